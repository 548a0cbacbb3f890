-- trade_stream_ingest: reference result over the raw tables, DuckDB dialect
SELECT DISTINCT * FROM origin_trades
