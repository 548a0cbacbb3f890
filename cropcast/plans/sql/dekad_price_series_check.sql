-- dekad_price_series_check: reference result over the raw tables, DuckDB dialect
WITH quotes AS (
    SELECT market, item, dekad_label,
           make_date(CAST(substr(dekad_label, 1, 4) AS INTEGER), CAST(substr(dekad_label, 5, 2) AS INTEGER),
                     CASE substr(dekad_label, 7) WHEN '상순' THEN 5 WHEN '중순' THEN 15 ELSE 25 END) AS anchor_d,
           price, prev_year, normal_price
    FROM dekad_quotes
    WHERE regexp_full_match(dekad_label, '[0-9]{4}(0[1-9]|1[0-2])(상순|중순|하순)')
),
distinct_rows AS (SELECT market, item, dekad_label, anchor_d, price, prev_year, normal_price, count(*) AS copies FROM quotes GROUP BY ALL),
per_dekad AS (
    SELECT market, item, dekad_label, anchor_d, sum(copies) AS rows, count(*) AS variants,
           sum(CASE WHEN price IS NULL THEN copies ELSE 0 END) AS null_price
    FROM distinct_rows GROUP BY 1, 2, 3, 4
)
SELECT market, item, CAST(sum(rows) AS BIGINT) AS n_rows,
       arg_min(dekad_label, anchor_d) AS first_label, arg_max(dekad_label, anchor_d) AS last_label,
       count(*) AS n_dekads,
       CAST(max(year(anchor_d) * 36 + (month(anchor_d) - 1) * 3 + (CASE WHEN day(anchor_d) <= 10 THEN 1 WHEN day(anchor_d) <= 20 THEN 2 ELSE 3 END) - 1)
            - min(year(anchor_d) * 36 + (month(anchor_d) - 1) * 3 + (CASE WHEN day(anchor_d) <= 10 THEN 1 WHEN day(anchor_d) <= 20 THEN 2 ELSE 3 END) - 1) + 1 - count(*) AS BIGINT) AS n_gaps,
       CAST(sum(rows - variants) AS BIGINT) AS n_repeated,
       count(*) FILTER (WHERE variants > 1) AS n_conflicts,
       CAST(sum(null_price) AS BIGINT) AS n_null_price
FROM per_dekad GROUP BY 1, 2
