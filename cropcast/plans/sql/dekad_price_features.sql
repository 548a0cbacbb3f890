-- dekad_price_features: reference result over the raw tables, DuckDB dialect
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
),
dekad_features AS (
    SELECT * FROM (
        SELECT market, item, dekad_label, anchor_d, price,
               lead(price, 1) OVER (PARTITION BY market, item ORDER BY anchor_d) AS target,
               lag(price, 1) OVER (PARTITION BY market, item ORDER BY anchor_d) AS lag_1,
               lag(price, 2) OVER (PARTITION BY market, item ORDER BY anchor_d) AS lag_2,
               lag(price, 3) OVER (PARTITION BY market, item ORDER BY anchor_d) AS lag_3,
               avg(price) OVER (PARTITION BY market, item ORDER BY anchor_d ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prior_mean_3,
               avg(price) OVER (PARTITION BY market, item ORDER BY anchor_d ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS prior_mean_6,
               lag(change, 1) OVER (PARTITION BY market, item ORDER BY anchor_d) AS change_lag_1,
               price / NULLIF(coalesce(prev_year, price) + 1, 0) AS ratio_prev_year,
               price / NULLIF(coalesce(normal_price, price) + 1, 0) AS ratio_normal,
               sin(2.0 * pi() * month(anchor_d) / 12.0) AS month_sin,
               cos(2.0 * pi() * month(anchor_d) / 12.0) AS month_cos,
               coalesce(prev_year, price) AS prev_year,
               coalesce(normal_price, price) AS normal_price
        FROM changed
    ) t
    WHERE target IS NOT NULL AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL
      AND prior_mean_3 IS NOT NULL AND prior_mean_6 IS NOT NULL AND change_lag_1 IS NOT NULL
      AND ratio_prev_year IS NOT NULL AND ratio_normal IS NOT NULL AND month_sin IS NOT NULL
      AND month_cos IS NOT NULL AND prev_year IS NOT NULL AND normal_price IS NOT NULL
)
SELECT * FROM dekad_features
