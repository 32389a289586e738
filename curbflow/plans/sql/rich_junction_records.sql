WITH scored AS ({scored}),
d AS (SELECT * FROM scored WHERE created_ts IS NOT NULL AND junction_name <> 'No Junction'),
rich AS (SELECT junction_name FROM d GROUP BY junction_name HAVING count(*) >= 500)
SELECT violation_id, junction_name, cis FROM d WHERE junction_name IN (SELECT junction_name FROM rich)
