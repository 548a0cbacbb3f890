-- monthly_area_volume: reference result over the raw tables, DuckDB dialect
WITH monthly AS (
    SELECT CAST(month(d) AS INTEGER) AS mon, area, coalesce(sum(volume), 0) AS total_volume, count(*) AS n_rows
    FROM (SELECT d, volume, CASE WHEN contains(coalesce(city, ''), '해남') THEN '해남'
                WHEN contains(coalesce(city, ''), '춘천') THEN '춘천'
                WHEN contains(coalesce(city, ''), '평창') OR contains(coalesce(city, ''), '강릉')
                  OR contains(coalesce(city, ''), '정선') OR contains(coalesce(city, ''), '태백') THEN '대관령'
                ELSE '기타' END AS area FROM origin_trades) t
    WHERE area IN ('해남', '대관령', '춘천')
    GROUP BY 1, 2
)
SELECT * FROM monthly
