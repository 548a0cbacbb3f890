-- dekad_price_from_daily: reference result over the raw tables, DuckDB dialect
WITH clean_prices AS (
    SELECT market, item, grade, d, unit, price, price_prev_day, price_prev_year, price_id
    FROM price_daily
    QUALIFY row_number() OVER (PARTITION BY market, item, grade, d
                               ORDER BY loaded_at DESC, price_id DESC) = 1
),
dek AS (
    SELECT market, item, grade, make_date(year(d), month(d), (CASE WHEN day(d) <= 10 THEN 1 WHEN day(d) <= 20 THEN 2 ELSE 3 END) * 10 - 5) AS anchor_d, avg(price) AS price, count(*) AS n_days
    FROM clean_prices WHERE price IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT a.market, a.item, a.grade, (strftime(a.anchor_d, '%Y%m') || CASE WHEN day(a.anchor_d) <= 10 THEN '상순' WHEN day(a.anchor_d) <= 20 THEN '중순' ELSE '하순' END) AS dekad_label, a.anchor_d, a.price,
       (SELECT b.price FROM dek b WHERE b.market = a.market AND b.item = a.item AND b.grade = a.grade
          AND month(b.anchor_d) = month(a.anchor_d) AND day(b.anchor_d) = day(a.anchor_d)
          AND year(b.anchor_d) = year(a.anchor_d) - 1) AS prev_year,
       (SELECT avg(b.price) FROM dek b WHERE b.market = a.market AND b.item = a.item AND b.grade = a.grade
          AND month(b.anchor_d) = month(a.anchor_d) AND day(b.anchor_d) = day(a.anchor_d)
          AND year(b.anchor_d) < year(a.anchor_d)) AS normal_price,
       a.n_days
FROM dek a
