-- arrival_trade_reconciliation: reference result over the raw tables, DuckDB dialect
WITH clean_arrivals AS (
    SELECT market, item, d, volume
    FROM arrival_daily
    QUALIFY row_number() OVER (PARTITION BY market, item, d
                               ORDER BY loaded_at DESC, arrival_id DESC) = 1
),
latest_trades AS (
    SELECT trade_id, d, market, item, volume
    FROM (SELECT DISTINCT * FROM origin_trades)
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at DESC, d DESC, market DESC,
             item DESC, province DESC NULLS LAST, city DESC NULLS LAST, grade DESC NULLS LAST,
             volume DESC NULLS LAST) = 1
),
traded AS (
    SELECT market, item, d, sum(volume) / 1000 AS traded_t, count(*) AS n_trades
    FROM latest_trades GROUP BY market, item, d
)
SELECT coalesce(a.market, t.market) AS market, coalesce(a.item, t.item) AS item, coalesce(a.d, t.d) AS d,
       a.volume AS arrival_t, t.traded_t, a.volume - t.traded_t AS gap_t, coalesce(t.n_trades, 0) AS n_trades,
       CASE WHEN t.n_trades IS NULL THEN 'arrivals' WHEN a.market IS NULL THEN 'trades' ELSE 'both' END AS found_in
FROM clean_arrivals a
FULL JOIN traded t ON t.market = a.market AND t.item = a.item AND t.d = a.d
