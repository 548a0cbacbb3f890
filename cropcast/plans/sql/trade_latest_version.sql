-- trade_latest_version: reference result over the raw tables, DuckDB dialect
WITH latest_trades AS (
    SELECT trade_id, d, market, item, province, city, grade, volume, ingested_at
    FROM (SELECT DISTINCT * FROM origin_trades)
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at DESC, d DESC, market DESC,
             item DESC, province DESC NULLS LAST, city DESC NULLS LAST, grade DESC NULLS LAST,
             volume DESC NULLS LAST) = 1
)
SELECT * FROM latest_trades
