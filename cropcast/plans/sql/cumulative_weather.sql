-- cumulative_weather: reference result over the raw tables, DuckDB dialect
WITH clean_weather AS (
    SELECT DISTINCT station, d, coalesce(temp_avg, 0) AS temp_avg, coalesce(rain, 0) AS rain,
           coalesce(sunshine, 0) AS sunshine, coalesce(radiation, 0) AS radiation
    FROM (SELECT DISTINCT trim(station) AS station, d, temp_avg, rain, sunshine, radiation FROM weather_obs) t
),
long AS (
    SELECT station, d, u.measure, u.x
    FROM (SELECT *, unnest([{'measure': 'temp_avg', 'x': temp_avg}, {'measure': 'rain', 'x': rain},
                            {'measure': 'sunshine', 'x': sunshine}, {'measure': 'radiation', 'x': radiation}]) AS u
          FROM clean_weather) t
),
sums AS (
    SELECT station, d, measure,
           sum(x) OVER (PARTITION BY station, measure ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
           sum(x) OVER (PARTITION BY station, measure ORDER BY d ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS s14,
           sum(x) OVER (PARTITION BY station, measure ORDER BY d ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
           sum(x) OVER (PARTITION BY station, measure ORDER BY d ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS s60,
           sum(x) OVER (PARTITION BY station, measure ORDER BY d ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS s90,
           sum(x) OVER (PARTITION BY station, measure ORDER BY d ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) AS s120
    FROM long
)
SELECT station, d, measure, c.n, c.value
FROM (SELECT station, d, measure,
             unnest([{'n': 7, 'value': s7}, {'n': 14, 'value': s14}, {'n': 30, 'value': s30},
                     {'n': 60, 'value': s60}, {'n': 90, 'value': s90}, {'n': 120, 'value': s120}]) AS c
      FROM sums) t
