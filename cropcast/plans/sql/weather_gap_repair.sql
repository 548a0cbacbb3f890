-- weather_gap_repair: reference result over the raw tables, DuckDB dialect
WITH cells AS (
    SELECT DISTINCT trim(station) AS station, d, u.measure, u.x
    FROM (SELECT station, d, unnest([{'measure': 'temp_avg', 'x': temp_avg}, {'measure': 'sunshine', 'x': sunshine},
                                     {'measure': 'radiation', 'x': radiation}]) AS u FROM weather_obs) t
),
daily AS (
    SELECT station, d, measure, avg(x) AS x FROM cells WHERE x IS NOT NULL GROUP BY station, d, measure
),
norms AS (
    SELECT station, month(d) AS mon, measure, avg(x) AS norm FROM daily GROUP BY station, mon, measure
),
above AS (
    SELECT y.d, y.measure, avg(y.x - n.norm) AS higher, count(*) AS n_stations
    FROM daily y JOIN norms n ON n.station = y.station AND n.mon = month(y.d) AND n.measure = y.measure
    GROUP BY y.d, y.measure
),
span AS (
    SELECT station, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM cells GROUP BY station
),
gaps AS (
    SELECT s.station, s.d, m.measure
    FROM span s CROSS JOIN (SELECT DISTINCT measure FROM cells) m
    ANTI JOIN daily y ON y.station = s.station AND y.d = s.d AND y.measure = m.measure
)
SELECT g.station, g.d, g.measure,
       CASE WHEN g.measure <> 'temp_avg' AND n.norm + coalesce(a.higher, 0) < 0 THEN 0
            ELSE n.norm + coalesce(a.higher, 0) END AS value,
       coalesce(a.n_stations, 0) AS n_stations
FROM gaps g
LEFT JOIN norms n ON n.station = g.station AND n.mon = month(g.d) AND n.measure = g.measure
LEFT JOIN above a ON a.d = g.d AND a.measure = g.measure
