-- dekad_weather_bank_wide: reference result over the raw tables, DuckDB dialect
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
rollup_long AS (
    SELECT region, station, dekad_label, anchor_d, u.variable, u.x,
           row_number() OVER (PARTITION BY station, u.variable ORDER BY anchor_d) AS rn
    FROM (SELECT region, station, dekad_label, anchor_d,
                 unnest([{'variable': 'temp_avg', 'x': temp_avg}, {'variable': 'temp_max', 'x': temp_max},
                         {'variable': 'temp_min', 'x': temp_min}, {'variable': 'humidity', 'x': humidity},
                         {'variable': 'rain', 'x': rain}, {'variable': 'sunshine', 'x': sunshine},
                         {'variable': 'radiation', 'x': radiation}]) AS u
          FROM rollup) t
),
bank AS (
    SELECT a.region, a.station, a.dekad_label, a.anchor_d, a.variable, CAST(w.n AS INTEGER) AS n,
           CASE WHEN count(b.x) = 0 THEN NULL
                WHEN a.variable IN ('temp_avg', 'temp_max', 'temp_min') THEN avg(b.x)
                ELSE sum(b.x) END AS value
    FROM rollup_long a
    CROSS JOIN (SELECT range AS n FROM range(1, 31)) w
    JOIN rollup_long b ON b.station = a.station AND b.variable = a.variable
                      AND b.rn BETWEEN a.rn - w.n + 1 AND a.rn
    GROUP BY a.region, a.station, a.dekad_label, a.anchor_d, a.variable, w.n
)
SELECT region, station, dekad_label, anchor_d,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 1) AS temp_avg_1,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 2) AS temp_avg_2,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 3) AS temp_avg_3,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 4) AS temp_avg_4,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 5) AS temp_avg_5,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 6) AS temp_avg_6,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 7) AS temp_avg_7,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 8) AS temp_avg_8,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 9) AS temp_avg_9,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 10) AS temp_avg_10,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 11) AS temp_avg_11,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 12) AS temp_avg_12,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 13) AS temp_avg_13,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 14) AS temp_avg_14,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 15) AS temp_avg_15,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 16) AS temp_avg_16,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 17) AS temp_avg_17,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 18) AS temp_avg_18,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 19) AS temp_avg_19,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 20) AS temp_avg_20,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 21) AS temp_avg_21,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 22) AS temp_avg_22,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 23) AS temp_avg_23,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 24) AS temp_avg_24,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 25) AS temp_avg_25,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 26) AS temp_avg_26,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 27) AS temp_avg_27,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 28) AS temp_avg_28,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 29) AS temp_avg_29,
       max(value) FILTER (WHERE variable = 'temp_avg' AND n = 30) AS temp_avg_30,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 1) AS temp_max_1,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 2) AS temp_max_2,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 3) AS temp_max_3,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 4) AS temp_max_4,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 5) AS temp_max_5,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 6) AS temp_max_6,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 7) AS temp_max_7,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 8) AS temp_max_8,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 9) AS temp_max_9,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 10) AS temp_max_10,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 11) AS temp_max_11,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 12) AS temp_max_12,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 13) AS temp_max_13,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 14) AS temp_max_14,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 15) AS temp_max_15,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 16) AS temp_max_16,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 17) AS temp_max_17,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 18) AS temp_max_18,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 19) AS temp_max_19,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 20) AS temp_max_20,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 21) AS temp_max_21,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 22) AS temp_max_22,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 23) AS temp_max_23,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 24) AS temp_max_24,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 25) AS temp_max_25,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 26) AS temp_max_26,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 27) AS temp_max_27,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 28) AS temp_max_28,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 29) AS temp_max_29,
       max(value) FILTER (WHERE variable = 'temp_max' AND n = 30) AS temp_max_30,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 1) AS temp_min_1,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 2) AS temp_min_2,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 3) AS temp_min_3,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 4) AS temp_min_4,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 5) AS temp_min_5,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 6) AS temp_min_6,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 7) AS temp_min_7,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 8) AS temp_min_8,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 9) AS temp_min_9,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 10) AS temp_min_10,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 11) AS temp_min_11,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 12) AS temp_min_12,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 13) AS temp_min_13,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 14) AS temp_min_14,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 15) AS temp_min_15,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 16) AS temp_min_16,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 17) AS temp_min_17,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 18) AS temp_min_18,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 19) AS temp_min_19,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 20) AS temp_min_20,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 21) AS temp_min_21,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 22) AS temp_min_22,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 23) AS temp_min_23,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 24) AS temp_min_24,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 25) AS temp_min_25,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 26) AS temp_min_26,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 27) AS temp_min_27,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 28) AS temp_min_28,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 29) AS temp_min_29,
       max(value) FILTER (WHERE variable = 'temp_min' AND n = 30) AS temp_min_30,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 1) AS humidity_1,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 2) AS humidity_2,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 3) AS humidity_3,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 4) AS humidity_4,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 5) AS humidity_5,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 6) AS humidity_6,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 7) AS humidity_7,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 8) AS humidity_8,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 9) AS humidity_9,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 10) AS humidity_10,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 11) AS humidity_11,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 12) AS humidity_12,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 13) AS humidity_13,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 14) AS humidity_14,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 15) AS humidity_15,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 16) AS humidity_16,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 17) AS humidity_17,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 18) AS humidity_18,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 19) AS humidity_19,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 20) AS humidity_20,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 21) AS humidity_21,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 22) AS humidity_22,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 23) AS humidity_23,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 24) AS humidity_24,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 25) AS humidity_25,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 26) AS humidity_26,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 27) AS humidity_27,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 28) AS humidity_28,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 29) AS humidity_29,
       max(value) FILTER (WHERE variable = 'humidity' AND n = 30) AS humidity_30,
       max(value) FILTER (WHERE variable = 'rain' AND n = 1) AS rain_1,
       max(value) FILTER (WHERE variable = 'rain' AND n = 2) AS rain_2,
       max(value) FILTER (WHERE variable = 'rain' AND n = 3) AS rain_3,
       max(value) FILTER (WHERE variable = 'rain' AND n = 4) AS rain_4,
       max(value) FILTER (WHERE variable = 'rain' AND n = 5) AS rain_5,
       max(value) FILTER (WHERE variable = 'rain' AND n = 6) AS rain_6,
       max(value) FILTER (WHERE variable = 'rain' AND n = 7) AS rain_7,
       max(value) FILTER (WHERE variable = 'rain' AND n = 8) AS rain_8,
       max(value) FILTER (WHERE variable = 'rain' AND n = 9) AS rain_9,
       max(value) FILTER (WHERE variable = 'rain' AND n = 10) AS rain_10,
       max(value) FILTER (WHERE variable = 'rain' AND n = 11) AS rain_11,
       max(value) FILTER (WHERE variable = 'rain' AND n = 12) AS rain_12,
       max(value) FILTER (WHERE variable = 'rain' AND n = 13) AS rain_13,
       max(value) FILTER (WHERE variable = 'rain' AND n = 14) AS rain_14,
       max(value) FILTER (WHERE variable = 'rain' AND n = 15) AS rain_15,
       max(value) FILTER (WHERE variable = 'rain' AND n = 16) AS rain_16,
       max(value) FILTER (WHERE variable = 'rain' AND n = 17) AS rain_17,
       max(value) FILTER (WHERE variable = 'rain' AND n = 18) AS rain_18,
       max(value) FILTER (WHERE variable = 'rain' AND n = 19) AS rain_19,
       max(value) FILTER (WHERE variable = 'rain' AND n = 20) AS rain_20,
       max(value) FILTER (WHERE variable = 'rain' AND n = 21) AS rain_21,
       max(value) FILTER (WHERE variable = 'rain' AND n = 22) AS rain_22,
       max(value) FILTER (WHERE variable = 'rain' AND n = 23) AS rain_23,
       max(value) FILTER (WHERE variable = 'rain' AND n = 24) AS rain_24,
       max(value) FILTER (WHERE variable = 'rain' AND n = 25) AS rain_25,
       max(value) FILTER (WHERE variable = 'rain' AND n = 26) AS rain_26,
       max(value) FILTER (WHERE variable = 'rain' AND n = 27) AS rain_27,
       max(value) FILTER (WHERE variable = 'rain' AND n = 28) AS rain_28,
       max(value) FILTER (WHERE variable = 'rain' AND n = 29) AS rain_29,
       max(value) FILTER (WHERE variable = 'rain' AND n = 30) AS rain_30,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 1) AS sunshine_1,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 2) AS sunshine_2,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 3) AS sunshine_3,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 4) AS sunshine_4,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 5) AS sunshine_5,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 6) AS sunshine_6,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 7) AS sunshine_7,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 8) AS sunshine_8,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 9) AS sunshine_9,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 10) AS sunshine_10,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 11) AS sunshine_11,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 12) AS sunshine_12,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 13) AS sunshine_13,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 14) AS sunshine_14,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 15) AS sunshine_15,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 16) AS sunshine_16,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 17) AS sunshine_17,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 18) AS sunshine_18,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 19) AS sunshine_19,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 20) AS sunshine_20,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 21) AS sunshine_21,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 22) AS sunshine_22,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 23) AS sunshine_23,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 24) AS sunshine_24,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 25) AS sunshine_25,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 26) AS sunshine_26,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 27) AS sunshine_27,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 28) AS sunshine_28,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 29) AS sunshine_29,
       max(value) FILTER (WHERE variable = 'sunshine' AND n = 30) AS sunshine_30,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 1) AS radiation_1,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 2) AS radiation_2,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 3) AS radiation_3,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 4) AS radiation_4,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 5) AS radiation_5,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 6) AS radiation_6,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 7) AS radiation_7,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 8) AS radiation_8,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 9) AS radiation_9,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 10) AS radiation_10,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 11) AS radiation_11,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 12) AS radiation_12,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 13) AS radiation_13,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 14) AS radiation_14,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 15) AS radiation_15,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 16) AS radiation_16,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 17) AS radiation_17,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 18) AS radiation_18,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 19) AS radiation_19,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 20) AS radiation_20,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 21) AS radiation_21,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 22) AS radiation_22,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 23) AS radiation_23,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 24) AS radiation_24,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 25) AS radiation_25,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 26) AS radiation_26,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 27) AS radiation_27,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 28) AS radiation_28,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 29) AS radiation_29,
       max(value) FILTER (WHERE variable = 'radiation' AND n = 30) AS radiation_30
FROM bank GROUP BY region, station, dekad_label, anchor_d
