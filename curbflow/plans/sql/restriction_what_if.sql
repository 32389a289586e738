WITH scored AS ({scored}),
d AS (SELECT junction_name, cis::DECIMAL(24, 4) AS c FROM scored WHERE created_ts IS NOT NULL),
base AS (SELECT sum(c)::DOUBLE AS b FROM d),
j AS (SELECT junction_name, count(*) AS n, sum(c)::DOUBLE AS s FROM d GROUP BY ALL)
SELECT sc.scenario_id, sc.junction_name, sc.restriction_pct,
  CASE WHEN j.n IS NOT NULL AND sc.restriction_pct IS NOT NULL THEN j.n END AS violations_affected,
  CASE WHEN j.n IS NOT NULL AND sc.restriction_pct IS NOT NULL THEN round_even(b * 100, 0) / 100 END AS baseline_total_cis,
  CASE WHEN j.n IS NOT NULL AND sc.restriction_pct IS NOT NULL THEN round_even((b - sc.restriction_pct * j.s) * 100, 0) / 100 END
    AS simulated_total_cis,
  CASE WHEN j.n IS NOT NULL AND sc.restriction_pct IS NOT NULL THEN round_even(sc.restriction_pct * j.s * 100, 0) / 100 END
    AS cis_reduction,
  CASE WHEN j.n IS NOT NULL AND sc.restriction_pct IS NOT NULL THEN round_even(sc.restriction_pct * j.s / b * 100 * 1000, 0) / 1000 END
    AS congestion_delta_pct,
  CASE WHEN j.n IS NULL THEN 'Junction not found: ' || coalesce(sc.junction_name, '')
       WHEN sc.restriction_pct IS NULL THEN 'Missing restriction' END AS error
FROM restriction_scenarios sc LEFT JOIN j ON sc.junction_name = j.junction_name, base
