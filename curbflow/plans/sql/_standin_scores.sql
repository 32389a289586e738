-- Squared-z anomaly score of every ticket and its strict 95th-percentile flag.
WITH scored AS ({scored}),
f AS (SELECT violation_id, junction_name, vehicle_type, hour_ist, cis AS cis_value,
        coalesce(cis, 0)::DOUBLE AS a, coalesce(vehicle_weight, 0)::DOUBLE AS b,
        coalesce(prox_score, 0)::DOUBLE AS c, coalesce(time_mult, 0)::DOUBLE AS d, coalesce(hour_ist, 0)::DOUBLE AS e,
        coalesce(weekday_num, 0)::DOUBLE AS f, coalesce(near_junction, 0)::DOUBLE AS g, coalesce(near_crossing, 0)::DOUBLE AS h
      FROM scored),
z AS (SELECT violation_id, junction_name, vehicle_type, hour_ist, cis_value,
  pow(CASE WHEN stddev_pop(a) OVER () > 0 THEN (a - avg(a) OVER ()) / stddev_pop(a) OVER () ELSE 0 END, 2)
  + pow(CASE WHEN stddev_pop(b) OVER () > 0 THEN (b - avg(b) OVER ()) / stddev_pop(b) OVER () ELSE 0 END, 2)
  + pow(CASE WHEN stddev_pop(c) OVER () > 0 THEN (c - avg(c) OVER ()) / stddev_pop(c) OVER () ELSE 0 END, 2)
  + pow(CASE WHEN stddev_pop(d) OVER () > 0 THEN (d - avg(d) OVER ()) / stddev_pop(d) OVER () ELSE 0 END, 2)
  + pow(CASE WHEN stddev_pop(e) OVER () > 0 THEN (e - avg(e) OVER ()) / stddev_pop(e) OVER () ELSE 0 END, 2)
  + pow(CASE WHEN stddev_pop(f) OVER () > 0 THEN (f - avg(f) OVER ()) / stddev_pop(f) OVER () ELSE 0 END, 2)
  + pow(CASE WHEN stddev_pop(g) OVER () > 0 THEN (g - avg(g) OVER ()) / stddev_pop(g) OVER () ELSE 0 END, 2)
  + pow(CASE WHEN stddev_pop(h) OVER () > 0 THEN (h - avg(h) OVER ()) / stddev_pop(h) OVER () ELSE 0 END, 2) AS score
  FROM f)
SELECT *, score > (SELECT quantile_cont(score, 0.95) FROM z) AS is_anomaly FROM z
