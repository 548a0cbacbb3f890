-- season_grade_matrix: reference result over the raw tables, DuckDB dialect
WITH rows AS (
    SELECT CASE WHEN month(d) IN (3, 4, 5) THEN '봄' WHEN month(d) IN (6, 7, 8) THEN '여름'
                WHEN month(d) IN (9, 10, 11) THEN '가을' ELSE '겨울' END AS season, province, grade, volume
    FROM origin_trades WHERE province IS NOT NULL AND grade IS NOT NULL
),
cells AS (SELECT season, province, grade, sum(volume) AS volume FROM rows GROUP BY 1, 2, 3)
SELECT p.season, p.province, g.grade, coalesce(c.volume, 0) AS volume
FROM (SELECT DISTINCT season, province FROM rows) p
CROSS JOIN (SELECT DISTINCT grade FROM rows) g
LEFT JOIN cells c ON c.season = p.season AND c.province = p.province AND c.grade = g.grade
