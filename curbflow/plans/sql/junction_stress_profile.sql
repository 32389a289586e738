WITH scored AS ({scored}),
h AS (SELECT junction_name, date_trunc('hour', created_ts) AS hb, count(*) AS c
      FROM scored WHERE created_ts IS NOT NULL AND junction_name <> 'No Junction' GROUP BY ALL),
x AS (SELECT *, c / max(c) OVER (PARTITION BY junction_name) AS x FROM h)
SELECT junction_name, round_even(avg(x) * 10000, 0) / 10000 AS mean_stress, round_even(max(x) * 10000, 0) / 10000 AS peak_stress,
       sum(c)::BIGINT AS total_violations, count(*) AS data_hours
FROM x GROUP BY junction_name
