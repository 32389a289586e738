WITH s AS ({standin_scores})
SELECT hour_ist, count(*) AS flagged FROM s WHERE is_anomaly AND hour_ist IS NOT NULL GROUP BY hour_ist
