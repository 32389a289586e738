WITH scored AS ({scored}),
f AS (SELECT violation_id, coalesce(cis, 0)::DOUBLE AS cis, coalesce(vehicle_weight, 0)::DOUBLE AS vw,
        coalesce(prox_score, 0)::DOUBLE AS ps, coalesce(time_mult, 0)::DOUBLE AS tm, coalesce(hour_ist, 0)::DOUBLE AS h,
        coalesce(weekday_num, 0)::DOUBLE AS wd, coalesce(near_junction, 0)::DOUBLE AS nj, coalesce(near_crossing, 0)::DOUBLE AS nc
      FROM scored)
SELECT violation_id,
  CASE WHEN stddev_pop(cis) OVER () > 0 THEN (cis - avg(cis) OVER ()) / stddev_pop(cis) OVER () ELSE 0 END AS z_cis,
  CASE WHEN stddev_pop(vw) OVER () > 0 THEN (vw - avg(vw) OVER ()) / stddev_pop(vw) OVER () ELSE 0 END AS z_vehicle_weight,
  CASE WHEN stddev_pop(ps) OVER () > 0 THEN (ps - avg(ps) OVER ()) / stddev_pop(ps) OVER () ELSE 0 END AS z_prox_score,
  CASE WHEN stddev_pop(tm) OVER () > 0 THEN (tm - avg(tm) OVER ()) / stddev_pop(tm) OVER () ELSE 0 END AS z_time_mult,
  CASE WHEN stddev_pop(h) OVER () > 0 THEN (h - avg(h) OVER ()) / stddev_pop(h) OVER () ELSE 0 END AS z_hour_ist,
  CASE WHEN stddev_pop(wd) OVER () > 0 THEN (wd - avg(wd) OVER ()) / stddev_pop(wd) OVER () ELSE 0 END AS z_weekday_num,
  CASE WHEN stddev_pop(nj) OVER () > 0 THEN (nj - avg(nj) OVER ()) / stddev_pop(nj) OVER () ELSE 0 END AS z_near_junction,
  CASE WHEN stddev_pop(nc) OVER () > 0 THEN (nc - avg(nc) OVER ()) / stddev_pop(nc) OVER () ELSE 0 END AS z_near_crossing
FROM f
