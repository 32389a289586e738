WITH h AS ({hotspots})
SELECT count(*) AS cells, count(*) FILTER (WHERE tier = 'Critical') AS critical, count(*) FILTER (WHERE tier = 'High') AS high,
       count(*) FILTER (WHERE tier = 'Medium') AS medium, count(*) FILTER (WHERE tier = 'Low') AS low,
       avg(persistence) AS avg_persistence
FROM h
