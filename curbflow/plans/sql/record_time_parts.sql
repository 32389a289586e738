WITH scored AS ({scored})
SELECT violation_id, created_ts, date_trunc('hour', created_ts) AS hour_bucket, CAST(created_ts AS DATE) AS utc_date,
  isoyear(created_ts)::INTEGER AS iso_year, weekofyear(created_ts)::INTEGER AS iso_week,
  coalesce(hour_ist, 0) AS hour, coalesce(weekday_num, 0) AS weekday, coalesce(month, 1) AS month_filled,
  CASE WHEN coalesce(weekday_num, 0) >= 5 THEN 1 ELSE 0 END AS weekend_flag,
  CASE WHEN coalesce(hour_ist, 0) IN (8, 9, 10, 17, 18, 19, 20) THEN 1 ELSE 0 END AS peak_flag,
  sin(2 * pi() * coalesce(hour_ist, 0) / 24.0) AS hour_sin, cos(2 * pi() * coalesce(hour_ist, 0) / 24.0) AS hour_cos
FROM scored
