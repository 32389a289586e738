WITH scored AS ({scored})
SELECT junction_name, date_trunc('hour', created_ts) AS hour_bucket, count(*) AS count
FROM scored WHERE created_ts IS NOT NULL GROUP BY ALL
