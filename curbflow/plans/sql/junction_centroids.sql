WITH scored AS ({scored})
SELECT junction_name, avg(latitude) AS lat, avg(longitude) AS lon FROM scored WHERE junction_name <> 'No Junction' GROUP BY ALL
