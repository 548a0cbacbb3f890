-- station_row_counts: reference result over the raw tables, DuckDB dialect
SELECT trim(station) AS station, count(*) AS n_rows, min(d) AS first_d, max(d) AS last_d
FROM weather_obs GROUP BY 1
