WITH s AS ({standin_scores})
SELECT count(*) AS total, count(*) FILTER (WHERE is_anomaly) AS flagged,
       count(*) FILTER (WHERE is_anomaly) / count(*) AS rate, max(score) AS max_score FROM s
