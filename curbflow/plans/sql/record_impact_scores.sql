WITH scored AS ({scored})
SELECT violation_id, junction_name, vehicle_type, vehicle_weight, near_junction, near_crossing, main_road,
       prox_score, time_mult, cis
FROM scored
