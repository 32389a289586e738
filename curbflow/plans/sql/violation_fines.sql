WITH scored AS ({scored}),
fines AS (
  SELECT violation_id, list_transform(violation_types, lambda x: regexp_replace(upper(x), '^\s+|\s+$', '', 'g')) AS k
  FROM scored
)
SELECT violation_id,
  greatest(500,
    CASE WHEN len(list_filter(k, lambda x: contains(x, 'PARKING NEAR ROAD CROSSING'))) > 0 THEN 1000 ELSE 500 END,
    CASE WHEN len(list_filter(k, lambda x: contains(x, 'PARKING IN A MAIN ROAD'))) > 0 THEN 750 ELSE 500 END,
    CASE WHEN len(list_filter(k, lambda x: contains(x, 'PARKING NEAR JUNCTION'))) > 0 THEN 1000 ELSE 500 END)::BIGINT
  AS fine_amount
FROM fines
