WITH scored AS ({scored}),
d AS (SELECT * FROM scored WHERE created_ts IS NOT NULL AND junction_name <> 'No Junction'),
rich AS (SELECT junction_name FROM d GROUP BY junction_name HAVING count(*) >= 500),
r AS (SELECT *, CAST(created_ts AS DATE) AS date, coalesce(hour_ist, 0) AS hour, coalesce(weekday_num, 0) AS wd,
             coalesce(month, 1) AS mo
      FROM d WHERE junction_name IN (SELECT junction_name FROM rich))
SELECT junction_name, date, hour, count(*) AS count, avg((vehicle_weight >= 2.0)::DOUBLE) AS heavy_pct,
       avg(vehicle_weight) AS avg_weight,
       arg_min(latitude, violation_id) FILTER (WHERE latitude IS NOT NULL) AS lat,
       arg_min(longitude, violation_id) FILTER (WHERE longitude IS NOT NULL) AS lon,
       arg_min(wd, violation_id)::INTEGER AS weekday, arg_min(mo, violation_id)::INTEGER AS month
FROM r GROUP BY ALL
