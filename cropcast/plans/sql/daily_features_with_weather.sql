-- daily_features_with_weather: reference result over the raw tables, DuckDB dialect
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
),
clean_weather AS (
    SELECT DISTINCT station, d, coalesce(temp_avg, 0) AS temp_avg, coalesce(rain, 0) AS rain,
           coalesce(sunshine, 0) AS sunshine, coalesce(radiation, 0) AS radiation
    FROM (SELECT DISTINCT trim(station) AS station, d, temp_avg, rain, sunshine, radiation FROM weather_obs) t
),
totals AS (
    SELECT station, d,
           sum(temp_avg) OVER w7 AS temp_avg_7, sum(temp_avg) OVER w14 AS temp_avg_14, sum(temp_avg) OVER w30 AS temp_avg_30, sum(temp_avg) OVER w60 AS temp_avg_60, sum(temp_avg) OVER w90 AS temp_avg_90, sum(temp_avg) OVER w120 AS temp_avg_120,
           sum(rain) OVER w7 AS rain_7, sum(rain) OVER w14 AS rain_14, sum(rain) OVER w30 AS rain_30, sum(rain) OVER w60 AS rain_60, sum(rain) OVER w90 AS rain_90, sum(rain) OVER w120 AS rain_120,
           sum(sunshine) OVER w7 AS sunshine_7, sum(sunshine) OVER w14 AS sunshine_14, sum(sunshine) OVER w30 AS sunshine_30, sum(sunshine) OVER w60 AS sunshine_60, sum(sunshine) OVER w90 AS sunshine_90, sum(sunshine) OVER w120 AS sunshine_120,
           sum(radiation) OVER w7 AS radiation_7, sum(radiation) OVER w14 AS radiation_14, sum(radiation) OVER w30 AS radiation_30, sum(radiation) OVER w60 AS radiation_60, sum(radiation) OVER w90 AS radiation_90, sum(radiation) OVER w120 AS radiation_120
    FROM clean_weather
    WINDOW w7 AS (PARTITION BY station ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w14 AS (PARTITION BY station ORDER BY d ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY station ORDER BY d ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
           w60 AS (PARTITION BY station ORDER BY d ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
           w90 AS (PARTITION BY station ORDER BY d ROWS BETWEEN 89 PRECEDING AND CURRENT ROW),
           w120 AS (PARTITION BY station ORDER BY d ROWS BETWEEN 119 PRECEDING AND CURRENT ROW)
),
routed AS (
    SELECT *, CASE WHEN month(d) BETWEEN 3 AND 5 THEN '춘천' WHEN month(d) BETWEEN 6 AND 8 THEN '대관령'
                   ELSE '해남' END AS source_station
    FROM daily_features
)
SELECT market, item, grade, r.d, source_station, target, mon, weekday, price, lag_1, lag_7, volume, volume_ma7,
       price_ma7, price_ma30,
       temp_avg_7, temp_avg_14, temp_avg_30, temp_avg_60, temp_avg_90, temp_avg_120,
       rain_7, rain_14, rain_30, rain_60, rain_90, rain_120,
       sunshine_7, sunshine_14, sunshine_30, sunshine_60, sunshine_90, sunshine_120,
       radiation_7, radiation_14, radiation_30, radiation_60, radiation_90, radiation_120
FROM routed r LEFT JOIN totals t ON t.station = r.source_station AND t.d = r.d
