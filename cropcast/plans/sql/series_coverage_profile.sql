-- series_coverage_profile: reference result over the raw tables, DuckDB dialect
WITH clean_prices AS (
    SELECT market, item, grade, d, unit, price, price_prev_day, price_prev_year, price_id
    FROM price_daily
    QUALIFY row_number() OVER (PARTITION BY market, item, grade, d
                               ORDER BY loaded_at DESC, price_id DESC) = 1
),
splits AS (
    SELECT 'all' AS split, * FROM clean_prices
    UNION ALL SELECT 'train', * FROM clean_prices WHERE d < DATE '2025-01-01'
    UNION ALL SELECT 'test', * FROM clean_prices WHERE d BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
),
series_keys AS (SELECT DISTINCT market, item, grade FROM clean_prices),
all_splits AS (SELECT * FROM series_keys CROSS JOIN (VALUES ('all'), ('train'), ('test')) s(split))
SELECT k.market, k.item, k.grade, k.split, count(s.d) AS n_rows, count(s.price) AS n_priced,
       min(s.d) AS first_d, max(s.d) AS last_d
FROM all_splits k LEFT JOIN splits s ON s.market = k.market AND s.item = k.item AND s.grade = k.grade AND s.split = k.split
GROUP BY 1, 2, 3, 4
