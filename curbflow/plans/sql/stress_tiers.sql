WITH scored AS ({scored}),
h AS (SELECT junction_name, date_trunc('hour', created_ts) AS hb, count(*) AS c
      FROM scored WHERE created_ts IS NOT NULL AND junction_name <> 'No Junction' GROUP BY ALL),
x AS (SELECT junction_name, c / max(c) OVER (PARTITION BY junction_name) AS x,
             row_number() OVER (PARTITION BY junction_name ORDER BY hb) AS i,
             count(*) OVER (PARTITION BY junction_name) AS n FROM h),
s AS (SELECT junction_name,
  round_even(least(greatest(sum(CASE WHEN i = 1 THEN pow(0.7, n - 1) * x ELSE 0.3 * pow(0.7, n - i) * x END), 0.0), 1.0) * 10000, 0) / 10000
    AS st FROM x GROUP BY junction_name),
t AS (SELECT CASE WHEN st <= 0.25 THEN 'Low' WHEN st <= 0.5 THEN 'Medium' WHEN st <= 0.75 THEN 'High'
                  WHEN st <= 1.01 THEN 'Critical' END AS tier FROM s),
tiers AS (SELECT * FROM (VALUES ('Low', 1), ('Medium', 2), ('High', 3), ('Critical', 4)) v(tier, tier_order))
SELECT tiers.tier, tiers.tier_order::INTEGER AS tier_order, count(t.tier) AS junctions
FROM tiers LEFT JOIN t ON tiers.tier = t.tier GROUP BY ALL
