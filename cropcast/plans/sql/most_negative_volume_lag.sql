-- most_negative_volume_lag: reference result over the raw tables, DuckDB dialect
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
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY market, item, grade ORDER BY d) AS rn FROM joined
),
lagcorr AS (
    SELECT a.market, a.item, a.grade, CAST(k.lag AS INTEGER) AS lag,
           regr_sxy(a.price_avg, b.volume_total) / NULLIF(sqrt(regr_sxx(a.price_avg, b.volume_total) * regr_syy(a.price_avg, b.volume_total)), 0) AS corr,
           CAST(regr_count(a.price_avg, b.volume_total) AS BIGINT) AS n_pairs
    FROM numbered a
    CROSS JOIN (SELECT range AS lag FROM range(-7, 8)) k
    LEFT JOIN numbered b ON b.market = a.market AND b.item = a.item AND b.grade = a.grade AND b.rn = a.rn - k.lag
    GROUP BY a.market, a.item, a.grade, k.lag
)
SELECT market, item, grade, lag AS best_lag, corr FROM lagcorr WHERE corr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market, item, grade ORDER BY corr, lag) = 1
