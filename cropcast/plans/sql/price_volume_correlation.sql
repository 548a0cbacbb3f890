-- price_volume_correlation: reference result over the raw tables, DuckDB dialect
WITH clean_prices AS (
    SELECT market, item, grade, d, unit, price, price_prev_day, price_prev_year, price_id
    FROM price_daily
    QUALIFY row_number() OVER (PARTITION BY market, item, grade, d
                               ORDER BY loaded_at DESC, price_id DESC) = 1
),
clean_arrivals AS (
    SELECT market, item, d, volume, volume_prev_day, volume_prev_year, arrival_id
    FROM arrival_daily
    QUALIFY row_number() OVER (PARTITION BY market, item, d
                               ORDER BY loaded_at DESC, arrival_id DESC) = 1
),
joined AS (
    SELECT p.market, p.item, p.grade, p.d, p.unit, p.price AS price_avg, p.price_prev_day,
           p.price_prev_year, a.volume AS volume_total, a.volume_prev_day, a.volume_prev_year
    FROM clean_prices p JOIN clean_arrivals a ON a.market = p.market AND a.item = p.item AND a.d = p.d
)
SELECT market, item, grade, regr_sxy(price_avg, volume_total) / NULLIF(sqrt(regr_sxx(price_avg, volume_total) * regr_syy(price_avg, volume_total)), 0) AS corr,
       CAST(regr_count(price_avg, volume_total) AS BIGINT) AS n_pairs
FROM joined GROUP BY market, item, grade
