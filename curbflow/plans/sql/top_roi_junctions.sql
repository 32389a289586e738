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
roi AS (
  SELECT junction_name, round_even(fines * (SELECT r FROM rate), 0)::BIGINT AS expected_revenue,
         (n * 144)::BIGINT AS congestion_saving, (ceil(n / 50)::BIGINT * 375)::BIGINT AS patrol_cost FROM j),
r2 AS (SELECT *, round_even((expected_revenue + congestion_saving) / (patrol_cost + 1.0) * 100, 0) / 100 AS roi_ratio FROM roi)
SELECT row_number() OVER (ORDER BY roi_ratio DESC, junction_name)::INTEGER AS roi_rank, junction_name, roi_ratio,
       expected_revenue, congestion_saving, patrol_cost
FROM r2 QUALIFY roi_rank <= 20
