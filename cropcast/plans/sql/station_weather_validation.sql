-- station_weather_validation: reference result over the raw tables, DuckDB dialect
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d
    FROM station_daily
),
distinct_rows AS (
    SELECT obs_date, region, station, temp_avg, temp_max, temp_min, humidity, rain, sunshine, radiation, d,
           count(*) AS copies
    FROM parsed GROUP BY ALL
),
marked AS (
    SELECT *, CASE WHEN d IS NOT NULL THEN count(*) OVER (PARTITION BY station, d) END AS on_day FROM distinct_rows
)
SELECT station, CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE d IS NULL), 0) AS BIGINT) AS bad_date,
       CAST(sum(copies - 1) AS BIGINT) AS repeated,
       count(*) FILTER (WHERE on_day > 1) AS conflict,
       CAST(coalesce(sum(copies) FILTER (WHERE temp_min > temp_max), 0) AS BIGINT) AS temp_order,
       CAST(coalesce(sum(copies) FILTER (WHERE humidity < 0 OR humidity > 100), 0) AS BIGINT) AS humidity_range,
       CAST(coalesce(sum(copies) FILTER (WHERE rain < 0 OR sunshine < 0 OR radiation < 0), 0) AS BIGINT) AS negative
FROM marked GROUP BY station
