WITH scored AS ({scored}),
rate AS (SELECT least(greatest(avg(validated::DOUBLE), 0.3), 0.9) AS r FROM scored),
f AS (
  SELECT junction_name, list_transform(violation_types, lambda x: regexp_replace(upper(x), '^\s+|\s+$', '', 'g')) AS k FROM scored
  WHERE junction_name <> 'No Junction'),
j AS (
  SELECT junction_name, count(*) AS n,
    sum(greatest(500,
      CASE WHEN len(list_filter(k, lambda x: contains(x, 'PARKING NEAR ROAD CROSSING'))) > 0 THEN 1000 ELSE 500 END,
      CASE WHEN len(list_filter(k, lambda x: contains(x, 'PARKING IN A MAIN ROAD'))) > 0 THEN 750 ELSE 500 END,
      CASE WHEN len(list_filter(k, lambda x: contains(x, 'PARKING NEAR JUNCTION'))) > 0 THEN 1000 ELSE 500 END)) AS fines
  FROM f GROUP BY ALL),
roi AS (SELECT round_even(fines * (SELECT r FROM rate), 0)::BIGINT AS rev, n * 144 AS sav, ceil(n / 50)::BIGINT * 375 AS cost FROM j)
SELECT sum(rev)::BIGINT AS total_revenue, sum(sav)::BIGINT AS total_saving, sum(cost)::BIGINT AS total_cost,
       round_even((sum(rev) + sum(sav)) / greatest(sum(cost), 1) * 10, 0) / 10 AS overall_roi
FROM roi
