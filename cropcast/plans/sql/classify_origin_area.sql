-- classify_origin_area: reference result over the raw tables, DuckDB dialect
SELECT city, CASE WHEN contains(coalesce(city, ''), '해남') THEN '해남'
                WHEN contains(coalesce(city, ''), '춘천') THEN '춘천'
                WHEN contains(coalesce(city, ''), '평창') OR contains(coalesce(city, ''), '강릉')
                  OR contains(coalesce(city, ''), '정선') OR contains(coalesce(city, ''), '태백') THEN '대관령'
                ELSE '기타' END AS area, count(*) AS n_rows
FROM origin_trades GROUP BY city
