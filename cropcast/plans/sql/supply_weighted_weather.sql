-- supply_weighted_weather: reference result over the raw tables, DuckDB dialect
WITH valid_days AS (
    SELECT DISTINCT obs_date, region, station, temp_avg, temp_max, temp_min, humidity, rain,
           sunshine, radiation, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS d
    FROM station_daily
    WHERE regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
),
station_region AS (
    SELECT station, first(region ORDER BY d, region) AS region FROM valid_days GROUP BY station
),
rollup AS (
    SELECT r.region, v.station, (strftime(v.d, '%Y%m') || CASE WHEN day(v.d) <= 10 THEN '상순' WHEN day(v.d) <= 20 THEN '중순' ELSE '하순' END) AS dekad_label, make_date(year(v.d), month(v.d), (CASE WHEN day(v.d) <= 10 THEN 1 WHEN day(v.d) <= 20 THEN 2 ELSE 3 END) * 10 - 5) AS anchor_d,
           avg(temp_avg) AS temp_avg, avg(temp_max) AS temp_max, avg(temp_min) AS temp_min,
           avg(humidity) AS humidity, coalesce(sum(rain), 0) AS rain,
           coalesce(sum(sunshine), 0) AS sunshine, coalesce(sum(radiation), 0) AS radiation,
           count(DISTINCT v.d) AS n_days
    FROM valid_days v JOIN station_region r ON r.station = v.station
    GROUP BY ALL
),
volumes AS (
    SELECT item, month(d) AS mon, area, greatest(coalesce(sum(volume), 0), 0) AS volume
    FROM (SELECT item, d, volume, CASE WHEN contains(coalesce(city, ''), '해남') THEN '해남'
                WHEN contains(coalesce(city, ''), '춘천') THEN '춘천'
                WHEN contains(coalesce(city, ''), '평창') OR contains(coalesce(city, ''), '강릉')
                  OR contains(coalesce(city, ''), '정선') OR contains(coalesce(city, ''), '태백') THEN '대관령'
                ELSE '기타' END AS area FROM origin_trades) t
    WHERE area <> '기타'
    GROUP BY ALL
),
shares AS (
    SELECT item, mon, area, volume / sum(volume) OVER (PARTITION BY item, mon) AS share
    FROM volumes
    QUALIFY sum(volume) OVER (PARTITION BY item, mon) > 0
),
plain AS (
    SELECT item, mon, coalesce(max(share) FILTER (WHERE area = '해남'), 0) AS share_haenam,
           coalesce(max(share) FILTER (WHERE area = '대관령'), 0) AS share_daegwallyeong,
           coalesce(max(share) FILTER (WHERE area = '춘천'), 0) AS share_chuncheon
    FROM shares GROUP BY item, mon
),
dekads AS (SELECT DISTINCT dekad_label, anchor_d FROM rollup WHERE station IN ('해남', '대관령', '춘천'))
SELECT p.item, k.dekad_label, k.anchor_d, share_haenam, share_daegwallyeong, share_chuncheon,
       sum(s.share * r.temp_avg) / sum(s.share) FILTER (WHERE r.temp_avg IS NOT NULL) AS temp_avg,
       sum(s.share * r.temp_max) / sum(s.share) FILTER (WHERE r.temp_max IS NOT NULL) AS temp_max,
       sum(s.share * r.temp_min) / sum(s.share) FILTER (WHERE r.temp_min IS NOT NULL) AS temp_min,
       sum(s.share * r.humidity) / sum(s.share) FILTER (WHERE r.humidity IS NOT NULL) AS humidity,
       sum(s.share * r.rain) / sum(s.share) FILTER (WHERE r.rain IS NOT NULL) AS rain,
       sum(s.share * r.sunshine) / sum(s.share) FILTER (WHERE r.sunshine IS NOT NULL) AS sunshine,
       sum(s.share * r.radiation) / sum(s.share) FILTER (WHERE r.radiation IS NOT NULL) AS radiation
FROM dekads k JOIN plain p ON p.mon = month(k.anchor_d)
LEFT JOIN shares s ON s.item = p.item AND s.mon = p.mon AND s.share > 0
LEFT JOIN rollup r ON r.station = s.area AND r.dekad_label = k.dekad_label
GROUP BY ALL
