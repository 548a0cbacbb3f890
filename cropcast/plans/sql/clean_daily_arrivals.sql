-- clean_daily_arrivals: reference result over the raw tables, DuckDB dialect
WITH clean_arrivals AS (
    SELECT market, item, d, volume, volume_prev_day, volume_prev_year, arrival_id
    FROM arrival_daily
    QUALIFY row_number() OVER (PARTITION BY market, item, d
                               ORDER BY loaded_at DESC, arrival_id DESC) = 1
)
SELECT * FROM clean_arrivals
