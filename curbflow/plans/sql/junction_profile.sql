WITH scored AS ({scored})
SELECT junction_name, avg(cis) AS cis_mean, count(*) AS violation_count, avg(latitude) AS lat, avg(longitude) AS lon,
       max(created_ts) AS latest, avg(validated::DOUBLE) AS validated_pct
FROM scored WHERE junction_name <> 'No Junction' GROUP BY ALL
