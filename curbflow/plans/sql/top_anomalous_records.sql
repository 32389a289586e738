WITH s AS ({standin_scores})
SELECT row_number() OVER (ORDER BY score DESC, violation_id)::INTEGER AS rank, violation_id, junction_name, vehicle_type,
       hour_ist, cis_value AS cis, score
FROM s ORDER BY rank LIMIT 30
