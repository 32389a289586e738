WITH scored AS ({scored})
SELECT row_number() OVER (ORDER BY count(*) DESC, vehicle_type)::INTEGER AS rank, vehicle_type, count(*) AS count
FROM scored GROUP BY vehicle_type ORDER BY rank LIMIT 10
