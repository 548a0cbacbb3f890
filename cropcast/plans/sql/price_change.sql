-- price_change: reference result over the raw tables, DuckDB dialect
WITH quotes AS (
    SELECT market, item, dekad_label,
           make_date(CAST(substr(dekad_label, 1, 4) AS INTEGER), CAST(substr(dekad_label, 5, 2) AS INTEGER),
                     CASE substr(dekad_label, 7) WHEN '상순' THEN 5 WHEN '중순' THEN 15 ELSE 25 END) AS anchor_d,
           price, prev_year, normal_price
    FROM dekad_quotes
    WHERE regexp_full_match(dekad_label, '[0-9]{4}(0[1-9]|1[0-2])(상순|중순|하순)')
),
series AS (SELECT DISTINCT * FROM quotes),
carried AS (
    SELECT *, last_value(price IGNORE NULLS) OVER (PARTITION BY market, item ORDER BY anchor_d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
    FROM series
),
changed AS (
    SELECT *, f / NULLIF(lag(f) OVER (PARTITION BY market, item ORDER BY anchor_d), 0) - 1 AS change FROM carried
)
SELECT market, item, dekad_label, price, change, lag(change, 1) OVER (PARTITION BY market, item ORDER BY anchor_d) AS change_lag_1 FROM changed
