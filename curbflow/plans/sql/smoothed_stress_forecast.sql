WITH scored AS ({scored}),
h AS (SELECT junction_name, date_trunc('hour', created_ts) AS hb, count(*) AS c
      FROM scored WHERE created_ts IS NOT NULL AND junction_name <> 'No Junction' GROUP BY ALL),
x AS (SELECT junction_name, c / max(c) OVER (PARTITION BY junction_name) AS x,
             row_number() OVER (PARTITION BY junction_name ORDER BY hb) AS i,
             count(*) OVER (PARTITION BY junction_name) AS n FROM h)
SELECT junction_name,
  round_even(least(greatest(sum(CASE WHEN i = 1 THEN pow(0.7, n - 1) * x ELSE 0.3 * pow(0.7, n - i) * x END), 0.0), 1.0) * 10000, 0) / 10000
    AS smoothed_stress,
  count(*) AS data_hours
FROM x GROUP BY junction_name
