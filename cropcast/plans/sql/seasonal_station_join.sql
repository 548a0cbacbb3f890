-- seasonal_station_join: reference result over the raw tables, DuckDB dialect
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
)
SELECT q.market, q.item, q.dekad_label, q.anchor_d, q.price, q.station AS source_station,
       r.temp_avg, r.temp_max, r.temp_min, r.humidity, r.rain, r.sunshine, r.radiation
FROM (SELECT *, CASE WHEN month(anchor_d) IN (12, 1, 2, 3, 4, 5) THEN '해남' ELSE '대관령' END AS station FROM quotes) q
LEFT JOIN rollup r ON r.station = q.station AND r.dekad_label = q.dekad_label
