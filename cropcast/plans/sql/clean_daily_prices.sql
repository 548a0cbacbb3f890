-- clean_daily_prices: reference result over the raw tables, DuckDB dialect
WITH clean_prices AS (
    SELECT market, item, grade, d, unit, price, price_prev_day, price_prev_year, price_id
    FROM price_daily
    QUALIFY row_number() OVER (PARTITION BY market, item, grade, d
                               ORDER BY loaded_at DESC, price_id DESC) = 1
)
SELECT * FROM clean_prices
