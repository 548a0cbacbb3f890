-- clean_regional_weather: reference result over the raw tables, DuckDB dialect
WITH clean_weather AS (
    SELECT DISTINCT station, d, coalesce(temp_avg, 0) AS temp_avg, coalesce(rain, 0) AS rain,
           coalesce(sunshine, 0) AS sunshine, coalesce(radiation, 0) AS radiation
    FROM (SELECT DISTINCT trim(station) AS station, d, temp_avg, rain, sunshine, radiation FROM weather_obs) t
)
SELECT * FROM clean_weather
