-- The hotspot report: cells, modes with ties to the smallest value, persistence, score, rank and tier.
WITH scored AS ({scored}),
c AS (SELECT *, round_even(latitude / 0.001, 0)::BIGINT AS cell_y, round_even(longitude / 0.001, 0)::BIGINT AS cell_x,
             coalesce(weekofyear(created_ts), 0) AS week
      FROM scored WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
c2 AS (SELECT *, cell_y::VARCHAR || '_' || cell_x::VARCHAR AS grid_id FROM c),
w AS (SELECT count(DISTINCT week) AS total_weeks FROM c2),
mh AS (SELECT grid_id, hour_ist AS v FROM (SELECT grid_id, hour_ist, count(*) AS n FROM c2 WHERE hour_ist IS NOT NULL GROUP BY ALL)
       QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY n DESC, hour_ist) = 1),
mv AS (SELECT grid_id, vehicle_type AS v FROM (SELECT grid_id, vehicle_type, count(*) AS n FROM c2 WHERE vehicle_type IS NOT NULL GROUP BY ALL)
       QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY n DESC, vehicle_type) = 1),
ms AS (SELECT grid_id, police_station AS v FROM (SELECT grid_id, police_station, count(*) AS n FROM c2 WHERE police_station IS NOT NULL GROUP BY ALL)
       QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY n DESC, police_station) = 1),
agg AS (SELECT grid_id, any_value(cell_y) AS cell_y, any_value(cell_x) AS cell_x, count(*) AS total_viol, avg(cis) AS avg_cis,
               max(cis) AS max_cis, count(DISTINCT week) AS weeks_active, count(DISTINCT month) AS months_active
        FROM c2 GROUP BY grid_id),
p AS (SELECT agg.*, mh.v::INTEGER AS peak_hour, mv.v AS top_vehicle, ms.v AS police_station,
             round_even(least(weeks_active / greatest((SELECT total_weeks FROM w), 1), 1.0) * 10000, 0) / 10000 AS persistence
      FROM agg LEFT JOIN mh USING (grid_id) LEFT JOIN mv USING (grid_id) LEFT JOIN ms USING (grid_id)),
s AS (SELECT *, round_even((0.4 * (total_viol - min(total_viol) OVER ()) / (max(total_viol) OVER () - min(total_viol) OVER () + 1e-9)
                 + 0.3 * (avg_cis - min(avg_cis) OVER ()) / (max(avg_cis) OVER () - min(avg_cis) OVER () + 1e-9)
                 + 0.3 * persistence) * 10000, 0) / 10000 AS hotspot_score FROM p),
q AS (SELECT quantile_cont(hotspot_score, 0.95) AS q95, quantile_cont(hotspot_score, 0.80) AS q80,
             quantile_cont(hotspot_score, 0.50) AS q50 FROM s)
SELECT grid_id, cell_y, cell_x, total_viol, avg_cis, max_cis, weeks_active, months_active, peak_hour, top_vehicle,
       police_station, persistence, hotspot_score,
       row_number() OVER (ORDER BY hotspot_score DESC, grid_id)::INTEGER AS hotspot_rank,
       CASE WHEN hotspot_score >= q95 THEN 'Critical' WHEN hotspot_score >= q80 THEN 'High'
            WHEN hotspot_score >= q50 THEN 'Medium' ELSE 'Low' END AS tier
FROM s, q
