-- dekad_weather_features_by_spec: reference result over the raw tables, DuckDB dialect
WITH valid_days AS (
    SELECT DISTINCT obs_date, region, station, temp_avg, temp_max, temp_min, humidity, rain,
           sunshine, radiation, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS d
    FROM station_daily
    WHERE regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
),
station_region AS (
    SELECT station, first(region ORDER BY d, region) AS region FROM valid_days GROUP BY station
),
rollup AS (
    SELECT r.region, v.station, (strftime(v.d, '%Y%m') || CASE WHEN day(v.d) <= 10 THEN '상순' WHEN day(v.d) <= 20 THEN '중순' ELSE '하순' END) AS dekad_label, make_date(year(v.d), month(v.d), (CASE WHEN day(v.d) <= 10 THEN 1 WHEN day(v.d) <= 20 THEN 2 ELSE 3 END) * 10 - 5) AS anchor_d,
           avg(temp_avg) AS temp_avg, avg(temp_max) AS temp_max, avg(temp_min) AS temp_min,
           avg(humidity) AS humidity, coalesce(sum(rain), 0) AS rain,
           coalesce(sum(sunshine), 0) AS sunshine, coalesce(sum(radiation), 0) AS radiation,
           count(DISTINCT v.d) AS n_days
    FROM valid_days v JOIN station_region r ON r.station = v.station
    GROUP BY ALL
),
quotes AS (
    SELECT market, item, dekad_label,
           make_date(CAST(substr(dekad_label, 1, 4) AS INTEGER), CAST(substr(dekad_label, 5, 2) AS INTEGER),
                     CASE substr(dekad_label, 7) WHEN '상순' THEN 5 WHEN '중순' THEN 15 ELSE 25 END) AS anchor_d,
           price, prev_year, normal_price
    FROM dekad_quotes
    WHERE regexp_full_match(dekad_label, '[0-9]{4}(0[1-9]|1[0-2])(상순|중순|하순)')
),
series AS (SELECT DISTINCT * FROM quotes),
spec_bank AS (
    SELECT station, dekad_label,
           sum(humidity) OVER (PARTITION BY station ORDER BY anchor_d ROWS BETWEEN 21 PRECEDING AND CURRENT ROW) AS b_humidity,
           avg(temp_min) OVER (PARTITION BY station ORDER BY anchor_d ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS b_temp_min,
           avg(temp_max) OVER (PARTITION BY station ORDER BY anchor_d ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) AS b_temp_max,
           sum(rain) OVER (PARTITION BY station ORDER BY anchor_d ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS b_rain,
           avg(temp_avg) OVER (PARTITION BY station ORDER BY anchor_d ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS b_temp_avg,
           sum(sunshine) OVER (PARTITION BY station ORDER BY anchor_d ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS b_sunshine,
           sum(radiation) OVER (PARTITION BY station ORDER BY anchor_d ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS b_radiation
    FROM rollup
),
step1 AS (
    SELECT * FROM (
        SELECT s.market, s.item, s.dekad_label, s.anchor_d, s.price, s.prev_year, s.normal_price,
               lag(b_temp_avg, 9) OVER (PARTITION BY market, item ORDER BY anchor_d) AS wx_temp_avg,
               lag(b_temp_max, 8) OVER (PARTITION BY market, item ORDER BY anchor_d) AS wx_temp_max,
               b_temp_min AS wx_temp_min,
               lag(b_humidity, 12) OVER (PARTITION BY market, item ORDER BY anchor_d) AS wx_humidity,
               b_rain AS wx_rain,
               lag(b_sunshine, 12) OVER (PARTITION BY market, item ORDER BY anchor_d) AS wx_sunshine,
               lag(b_radiation, 9) OVER (PARTITION BY market, item ORDER BY anchor_d) AS wx_radiation
        FROM (SELECT *, CASE WHEN month(anchor_d) IN (12, 1, 2, 3, 4, 5) THEN '해남' ELSE '대관령' END AS station FROM series) s
        LEFT JOIN spec_bank b ON b.station = s.station AND b.dekad_label = s.dekad_label
    ) t
    WHERE market IS NOT NULL AND item IS NOT NULL AND dekad_label IS NOT NULL AND anchor_d IS NOT NULL
      AND price IS NOT NULL AND prev_year IS NOT NULL AND normal_price IS NOT NULL AND wx_temp_avg IS NOT NULL AND wx_temp_max IS NOT NULL AND wx_temp_min IS NOT NULL AND wx_humidity IS NOT NULL AND wx_rain IS NOT NULL AND wx_sunshine IS NOT NULL AND wx_radiation IS NOT NULL
),
step3 AS (
    SELECT market, item, dekad_label, anchor_d, price,
           lead(price, 1) OVER (PARTITION BY market, item ORDER BY anchor_d) AS target,
           lag(price, 1) OVER (PARTITION BY market, item ORDER BY anchor_d) AS lag_1,
           lag(price, 2) OVER (PARTITION BY market, item ORDER BY anchor_d) AS lag_2,
           CASE WHEN count(price) OVER (PARTITION BY market, item ORDER BY anchor_d ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
                THEN avg(price) OVER (PARTITION BY market, item ORDER BY anchor_d ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS prior_mean_3_strict,
           price / NULLIF(lag(price, 1) OVER (PARTITION BY market, item ORDER BY anchor_d), 0) - 1 AS change,
           sin(2.0 * pi() * month(anchor_d) / 12.0) AS month_sin,
           cos(2.0 * pi() * month(anchor_d) / 12.0) AS month_cos,
           wx_temp_avg, wx_temp_max, wx_temp_min, wx_humidity, wx_rain, wx_sunshine, wx_radiation
    FROM step1
)
SELECT * FROM step3
WHERE target IS NOT NULL AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND prior_mean_3_strict IS NOT NULL
  AND change IS NOT NULL
