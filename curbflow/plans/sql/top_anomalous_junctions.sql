WITH s AS ({standin_scores})
SELECT row_number() OVER (ORDER BY count(*) DESC, junction_name)::INTEGER AS rank, junction_name, count(*) AS flagged,
       avg(score) AS avg_score, avg(cis_value) AS avg_cis
FROM s WHERE is_anomaly GROUP BY junction_name ORDER BY rank LIMIT 20
