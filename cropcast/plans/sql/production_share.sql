-- production_share: reference result over the raw tables, DuckDB dialect
WITH production AS (
    SELECT province, yr, crop,
           CASE WHEN isfinite(try_cast(replace(trim(tons_text), ',', '') AS DOUBLE))
                THEN try_cast(replace(trim(tons_text), ',', '') AS DOUBLE) ELSE 0 END AS tons
    FROM crop_output
),
shares AS (
    SELECT season, province, tons, tons / total AS share FROM (
        SELECT season, province, tons, sum(tons) OVER (PARTITION BY season) AS total FROM (
            SELECT CASE crop WHEN '일반봄배추' THEN '봄' WHEN '노지봄배추' THEN '봄' WHEN '고랭지배추' THEN '여름'
                             WHEN '노지가을배추' THEN '가을' WHEN '노지겨울배추' THEN '겨울' END AS season,
                   province, sum(tons) AS tons
            FROM production
            WHERE yr = 2024 AND province IS DISTINCT FROM '계'
              AND crop IN ('일반봄배추', '노지봄배추', '고랭지배추', '노지가을배추', '노지겨울배추')
            GROUP BY 1, 2
        ) a
    ) b WHERE total > 0
)
SELECT * FROM shares
