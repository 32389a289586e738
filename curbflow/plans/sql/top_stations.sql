WITH scored AS ({scored})
SELECT row_number() OVER (ORDER BY count(*) DESC, police_station)::INTEGER AS rank, police_station,
       count(*) AS violations, avg(cis) AS avg_cis
FROM scored WHERE police_station IS NOT NULL GROUP BY police_station ORDER BY rank LIMIT 10
