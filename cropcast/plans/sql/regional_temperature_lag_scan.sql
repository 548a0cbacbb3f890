-- regional_temperature_lag_scan: reference result over the raw tables, DuckDB dialect
WITH clean_prices AS (
    SELECT market, item, grade, d, unit, price, price_prev_day, price_prev_year, price_id
    FROM price_daily
    QUALIFY row_number() OVER (PARTITION BY market, item, grade, d
                               ORDER BY loaded_at DESC, price_id DESC) = 1
),
weather AS (SELECT DISTINCT station_id, trim(station) AS station, d, temp_avg, rain, sunshine, radiation FROM weather_obs),
routed AS (
    SELECT market, item, grade, d, price,
           CASE WHEN month(d) IN (3, 4, 5) THEN '춘천' WHEN month(d) IN (6, 7, 8) THEN '대관령' ELSE '해남' END AS station
    FROM clean_prices
),
scan AS (
    SELECT r.market, r.item, r.grade, r.station, CAST(date_diff('day', w.d, r.d) AS INTEGER) AS lag,
           regr_sxy(r.price, w.temp_avg) / NULLIF(sqrt(regr_sxx(r.price, w.temp_avg) * regr_syy(r.price, w.temp_avg)), 0) AS corr, count(*) AS n_rows
    FROM routed r JOIN weather w ON w.station = r.station AND r.d - w.d BETWEEN 0 AND 90
    GROUP BY 1, 2, 3, 4, 5
    HAVING count(*) > 30
)
SELECT market, item, grade, station, lag, corr, abs(corr) AS abs_corr, n_rows FROM scan
