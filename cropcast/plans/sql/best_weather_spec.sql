-- best_weather_spec: reference result over the raw tables, DuckDB dialect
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
),
quotes AS (
    SELECT market, item, dekad_label,
           make_date(CAST(substr(dekad_label, 1, 4) AS INTEGER), CAST(substr(dekad_label, 5, 2) AS INTEGER),
                     CASE substr(dekad_label, 7) WHEN '상순' THEN 5 WHEN '중순' THEN 15 ELSE 25 END) AS anchor_d,
           price, prev_year, normal_price
    FROM dekad_quotes
    WHERE regexp_full_match(dekad_label, '[0-9]{4}(0[1-9]|1[0-2])(상순|중순|하순)')
),
grid_quotes AS (
    SELECT *, row_number() OVER (PARTITION BY market, item ORDER BY anchor_d, price NULLS FIRST, prev_year NULLS FIRST, normal_price NULLS FIRST) AS rn, CASE WHEN month(anchor_d) IN (12, 1, 2, 3, 4, 5) THEN '해남' ELSE '대관령' END AS station
    FROM (SELECT DISTINCT * FROM quotes WHERE year(anchor_d) > 2018) q
),
spliced AS (
    SELECT g.market, g.item, g.rn, b.variable, b.n, b.value
    FROM grid_quotes g JOIN bank b ON b.station = g.station AND b.dekad_label = g.dekad_label
),
pairs AS (
    SELECT t.market, t.item, s.variable, s.n, l.lag, t.price AS p, s.value AS v
    FROM grid_quotes t
    CROSS JOIN (SELECT range AS lag FROM range(0, 13)) l
    JOIN spliced s ON s.market = t.market AND s.item = t.item AND s.rn = t.rn - l.lag
),
grid AS (
    SELECT market, item, variable, CAST(n AS INTEGER) AS n, CAST(lag AS INTEGER) AS lag,
           regr_sxy(p, v) / NULLIF(sqrt(regr_sxx(p, v) * regr_syy(p, v)), 0) AS corr, CAST(regr_count(p, v) AS BIGINT) AS n_pairs
    FROM pairs GROUP BY market, item, variable, n, lag
)
SELECT market, item, variable, n, lag, corr, abs(corr) AS abs_corr FROM grid WHERE corr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market, item, variable ORDER BY abs(corr) DESC, n, lag) = 1
