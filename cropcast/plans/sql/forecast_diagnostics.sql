-- forecast_diagnostics: reference result over the raw tables, DuckDB dialect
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
),
origins AS (
    SELECT market, item, dekad_label, anchor_d, price AS current, target AS actual, prior_mean_3
    FROM dekad_features WHERE anchor_d BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
),
strict_means AS (
    SELECT market, item, dekad_label,
           CASE WHEN count(price) OVER (PARTITION BY market, item ORDER BY anchor_d ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
                THEN avg(price) OVER (PARTITION BY market, item ORDER BY anchor_d ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS prior_mean_3_strict
    FROM series
),
forecasts AS (
    SELECT market, item, dekad_label, current, actual, current AS predicted, 'last_value' AS model FROM origins
    UNION ALL
    SELECT market, item, dekad_label, current, actual, prior_mean_3 AS predicted, 'prior_mean_3' AS model FROM origins
),
forecasts3 AS (
    SELECT * FROM forecasts
    UNION ALL
    SELECT o.market, o.item, o.dekad_label, o.current, o.actual, s.prior_mean_3_strict AS predicted,
           'prior_mean_3_strict' AS model
    FROM origins o LEFT JOIN strict_means s USING (market, item, dekad_label)
),
metrics AS (
    SELECT market, item, model, count(*) AS n,
           avg(abs(actual - predicted)) AS mae,
           sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
           1 - avg((actual - predicted) * (actual - predicted)) / NULLIF(var_pop(actual), 0) AS r2,
           avg(CASE WHEN actual <> 0 THEN abs(actual - predicted) / abs(actual) * 100 END) AS mape,
           count(*) FILTER (WHERE actual <> 0) AS n_mape
    FROM forecasts WHERE predicted IS NOT NULL
    GROUP BY market, item, model
),
champion AS (
    SELECT market, item,
           CASE WHEN cm IS NOT NULL AND (pm IS NULL OR cm <= pm) THEN 'prior_mean_3' ELSE 'last_value' END AS champion,
           CASE WHEN cm IS NOT NULL AND (pm IS NULL OR cm <= pm) THEN cm ELSE pm END AS champion_mae,
           CASE WHEN cm IS NOT NULL AND (pm IS NULL OR cm <= pm) THEN pm ELSE cm END AS other_mae
    FROM (SELECT market, item,
                 max(mae) FILTER (WHERE model = 'last_value') AS pm,
                 max(mae) FILTER (WHERE model = 'prior_mean_3') AS cm
          FROM metrics GROUP BY market, item) t
),
report AS (
    SELECT f.market, f.item, f.dekad_label, f.current, f.actual, f.predicted,
           f.actual - f.predicted AS error,
           (f.actual - f.predicted) / NULLIF(f.actual, 0) * 100 AS error_pct, f.model
    FROM forecasts f JOIN champion c ON c.market = f.market AND c.item = f.item AND c.champion = f.model
    WHERE f.predicted IS NOT NULL
),
span AS (
    SELECT market, item, least(min(actual), min(predicted)) AS lo, greatest(max(actual), max(predicted)) AS hi
    FROM report GROUP BY 1, 2
)
SELECT f.market, f.item, f.dekad_label, f.anchor_d,
       CASE WHEN f.anchor_d < DATE '2025-01-01' THEN 'history'
            WHEN f.anchor_d <= DATE '2025-12-31' THEN 'forecast' END AS phase,
       f.price,
       CASE WHEN f.anchor_d BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' THEN r.predicted END AS predicted,
       CASE WHEN f.anchor_d BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND r.error IS NOT NULL THEN r.error > 0 END AS under,
       s.lo, s.hi
FROM dekad_features f
LEFT JOIN report r ON r.market = f.market AND r.item = f.item AND r.dekad_label = f.dekad_label
LEFT JOIN span s ON s.market = f.market AND s.item = f.item
