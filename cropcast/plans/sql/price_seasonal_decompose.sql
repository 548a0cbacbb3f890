-- price_seasonal_decompose: reference result over the raw tables, DuckDB dialect
WITH clean_prices AS (
    SELECT market, item, grade, d, unit, price, price_prev_day, price_prev_year, price_id
    FROM price_daily
    QUALIFY row_number() OVER (PARTITION BY market, item, grade, d
                               ORDER BY loaded_at DESC, price_id DESC) = 1
),
numbered AS (
    SELECT market, item, grade, d, price,
           row_number() OVER (PARTITION BY market, item, grade ORDER BY d) AS t,
           count(*) OVER (PARTITION BY market, item, grade) AS n
    FROM clean_prices WHERE price IS NOT NULL
),
trended AS (
    SELECT *, CASE WHEN t > 182 AND t <= n - 182
                   THEN avg(price) OVER (PARTITION BY market, item, grade ORDER BY d ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING) END AS trend,
           (t - 1) % 365 AS phase,
           CASE WHEN count(price) OVER (PARTITION BY market, item, grade ORDER BY d ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30
                THEN avg(price) OVER (PARTITION BY market, item, grade ORDER BY d ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS ma30
    FROM numbered WHERE n >= 730
),
phase_means AS (
    SELECT market, item, grade, phase, avg(price - trend) AS pm
    FROM trended WHERE trend IS NOT NULL GROUP BY 1, 2, 3, 4
),
seasonal AS (
    SELECT market, item, grade, phase, pm - avg(pm) OVER (PARTITION BY market, item, grade) AS seasonal
    FROM phase_means
)
SELECT t.market, t.item, t.grade, t.d, t.price, t.trend, s.seasonal, t.price - t.trend - s.seasonal AS resid, t.ma30
FROM trended t LEFT JOIN seasonal s ON s.market = t.market AND s.item = t.item AND s.grade = t.grade AND s.phase = t.phase
