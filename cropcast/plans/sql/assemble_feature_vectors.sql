-- assemble_feature_vectors: reference result over the raw tables, DuckDB dialect
WITH clean_prices AS (
    SELECT market, item, grade, d, unit, price, price_prev_day, price_prev_year, price_id
    FROM price_daily
    QUALIFY row_number() OVER (PARTITION BY market, item, grade, d
                               ORDER BY loaded_at DESC, price_id DESC) = 1
),
clean_arrivals AS (
    SELECT market, item, d, volume, volume_prev_day, volume_prev_year, arrival_id
    FROM arrival_daily
    QUALIFY row_number() OVER (PARTITION BY market, item, d
                               ORDER BY loaded_at DESC, arrival_id DESC) = 1
),
joined AS (
    SELECT p.market, p.item, p.grade, p.d, p.unit, p.price AS price_avg, p.price_prev_day,
           p.price_prev_year, a.volume AS volume_total, a.volume_prev_day, a.volume_prev_year
    FROM clean_prices p JOIN clean_arrivals a ON a.market = p.market AND a.item = p.item AND a.d = p.d
),
daily_features AS (
    SELECT * FROM (
        SELECT market, item, grade, d,
               lead(price_avg, 7) OVER (PARTITION BY market, item, grade ORDER BY d) AS target,
               CAST(month(d) AS INTEGER) AS mon,
               CAST(isodow(d) - 1 AS INTEGER) AS weekday,
               price_avg AS price,
               lag(price_avg, 1) OVER (PARTITION BY market, item, grade ORDER BY d) AS lag_1,
               lag(price_avg, 7) OVER (PARTITION BY market, item, grade ORDER BY d) AS lag_7,
               volume_total AS volume,
               CASE WHEN count(volume_total) OVER (PARTITION BY market, item, grade ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
                    THEN avg(volume_total) OVER (PARTITION BY market, item, grade ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS volume_ma7,
               CASE WHEN count(price_avg) OVER (PARTITION BY market, item, grade ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
                    THEN avg(price_avg) OVER (PARTITION BY market, item, grade ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS price_ma7,
               CASE WHEN count(price_avg) OVER (PARTITION BY market, item, grade ORDER BY d ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30
                    THEN avg(price_avg) OVER (PARTITION BY market, item, grade ORDER BY d ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS price_ma30
        FROM joined
    ) f
    WHERE target IS NOT NULL AND mon IS NOT NULL AND weekday IS NOT NULL AND price IS NOT NULL
      AND lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND volume IS NOT NULL AND volume_ma7 IS NOT NULL
      AND price_ma7 IS NOT NULL AND price_ma30 IS NOT NULL
)
SELECT market, item, grade, d,
       [CAST(mon AS DOUBLE), CAST(weekday AS DOUBLE), price, lag_1, lag_7, volume, volume_ma7, price_ma7, price_ma30] AS features,
       target AS label
FROM daily_features
