WITH scored AS ({scored}),
p AS (SELECT junction_name, max(created_ts) AS latest FROM scored WHERE junction_name <> 'No Junction' GROUP BY ALL),
a AS (SELECT junction_name, (epoch_us(max(latest) OVER ()) - epoch_us(latest)) / 3.6e9 AS age_h FROM p)
SELECT junction_name, age_h, least(greatest(1 - age_h / (max(age_h) OVER () + 1), 0.0), 1.0) AS recency_score FROM a
