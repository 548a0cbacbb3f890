-- dekad_quote_dates: reference result over the raw tables, DuckDB dialect
WITH quotes AS (
    SELECT market, item, dekad_label,
           make_date(CAST(substr(dekad_label, 1, 4) AS INTEGER), CAST(substr(dekad_label, 5, 2) AS INTEGER),
                     CASE substr(dekad_label, 7) WHEN '상순' THEN 5 WHEN '중순' THEN 15 ELSE 25 END) AS anchor_d,
           price, prev_year, normal_price
    FROM dekad_quotes
    WHERE regexp_full_match(dekad_label, '[0-9]{4}(0[1-9]|1[0-2])(상순|중순|하순)')
)
SELECT * FROM quotes
