-- dekad_calendar: reference result over the raw tables, DuckDB dialect
WITH valid_days AS (
    SELECT DISTINCT obs_date, region, station, temp_avg, temp_max, temp_min, humidity, rain,
           sunshine, radiation, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS d
    FROM station_daily
    WHERE regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
)
SELECT d, CAST(year(d) AS INTEGER) AS yr, CAST(month(d) AS INTEGER) AS mon, CAST(day(d) AS INTEGER) AS dom,
       CAST(isodow(d) - 1 AS INTEGER) AS weekday, CAST((CASE WHEN day(d) <= 10 THEN 1 WHEN day(d) <= 20 THEN 2 ELSE 3 END) AS INTEGER) AS dekad_idx,
       (strftime(d, '%Y%m') || CASE WHEN day(d) <= 10 THEN '상순' WHEN day(d) <= 20 THEN '중순' ELSE '하순' END) AS dekad_label, make_date(year(d), month(d), (CASE WHEN day(d) <= 10 THEN 1 WHEN day(d) <= 20 THEN 2 ELSE 3 END) * 10 - 5) AS anchor_d,
       CAST(year(d) * 36 + (month(d) - 1) * 3 + (CASE WHEN day(d) <= 10 THEN 1 WHEN day(d) <= 20 THEN 2 ELSE 3 END) - 1 AS INTEGER) AS dekad_ordinal,
       CASE WHEN month(d) IN (3, 4, 5) THEN '봄' WHEN month(d) IN (6, 7, 8) THEN '여름'
                WHEN month(d) IN (9, 10, 11) THEN '가을' ELSE '겨울' END AS season
FROM (SELECT DISTINCT d FROM valid_days) t
