WITH scored AS ({scored}),
d AS (SELECT police_station, coalesce(hour_ist, 0) AS hour, coalesce(month, 1) AS m, validated::DOUBLE AS v
      FROM scored WHERE created_ts IS NOT NULL),
g AS (SELECT avg(v) AS g FROM d WHERE m <> 4),
te AS (SELECT police_station, hour, (sum(v) + 20 * (SELECT g FROM g)) / (count(*) + 20) AS te
       FROM d WHERE m <> 4 AND police_station IS NOT NULL GROUP BY ALL)
SELECT avg(pow(coalesce(te.te, (SELECT g FROM g)) - d.v, 2)) AS brier
FROM d LEFT JOIN te ON d.police_station = te.police_station AND d.hour = te.hour WHERE d.m <> 4
