-- weather_null_count: reference result over the raw tables, DuckDB dialect
SELECT column_name, null_cells FROM (
    SELECT 'station_id' AS column_name, count(*) FILTER (WHERE station_id IS NULL) AS null_cells, 1 AS o FROM weather_obs
    UNION ALL SELECT 'station', count(*) FILTER (WHERE station IS NULL), 2 FROM weather_obs
    UNION ALL SELECT 'd', count(*) FILTER (WHERE d IS NULL), 3 FROM weather_obs
    UNION ALL SELECT 'temp_avg', count(*) FILTER (WHERE temp_avg IS NULL OR isnan(temp_avg)), 4 FROM weather_obs
    UNION ALL SELECT 'rain', count(*) FILTER (WHERE rain IS NULL OR isnan(rain)), 5 FROM weather_obs
    UNION ALL SELECT 'sunshine', count(*) FILTER (WHERE sunshine IS NULL OR isnan(sunshine)), 6 FROM weather_obs
    UNION ALL SELECT 'radiation', count(*) FILTER (WHERE radiation IS NULL OR isnan(radiation)), 7 FROM weather_obs
) t
