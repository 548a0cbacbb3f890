-- daily_price_moving_averages: reference result over the raw tables, DuckDB dialect
WITH clean_prices AS (
    SELECT market, item, grade, d, unit, price, price_prev_day, price_prev_year, price_id
    FROM price_daily
    QUALIFY row_number() OVER (PARTITION BY market, item, grade, d
                               ORDER BY loaded_at DESC, price_id DESC) = 1
)
SELECT market, item, grade, d, price,
       CASE WHEN count(price) OVER (PARTITION BY market, item, grade ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
            THEN avg(price) OVER (PARTITION BY market, item, grade ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS ma7,
       CASE WHEN count(price) OVER (PARTITION BY market, item, grade ORDER BY d ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30
            THEN avg(price) OVER (PARTITION BY market, item, grade ORDER BY d ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS ma30
FROM clean_prices
