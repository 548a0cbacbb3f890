-- production_long_table: reference result over the raw tables, DuckDB dialect
WITH production AS (
    SELECT province, yr, crop,
           CASE WHEN isfinite(try_cast(replace(trim(tons_text), ',', '') AS DOUBLE))
                THEN try_cast(replace(trim(tons_text), ',', '') AS DOUBLE) ELSE 0 END AS tons
    FROM crop_output
)
SELECT * FROM production
