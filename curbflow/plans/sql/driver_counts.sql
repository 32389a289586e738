WITH scored AS ({scored}),
l AS (
  SELECT CASE WHEN coalesce(weekend, 0) = 1 THEN 'weekend_pattern'
       WHEN near_junction = 1 AND coalesce(peak_hour, 0) = 0 THEN 'junction_proximity'
       WHEN vehicle_weight >= 2.0 THEN CASE WHEN near_junction = 1 THEN 'heavy_vehicle + junction' ELSE 'heavy_vehicle' END
       WHEN coalesce(peak_hour, 0) = 1 THEN CASE WHEN near_junction = 1 THEN 'peak_hour + junction' ELSE 'peak_hour' END
       ELSE 'time_of_day' END AS top_driver
  FROM scored WHERE created_ts IS NOT NULL
)
SELECT top_driver, count(*) AS count FROM l GROUP BY top_driver
