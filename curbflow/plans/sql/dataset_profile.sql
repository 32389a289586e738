WITH scored AS ({scored}),
d AS (SELECT *, created_ts IS NOT NULL AS dated, coalesce(month, 1) AS m, CAST(created_ts AS DATE) AS dd FROM scored)
SELECT count(*) AS rows, count(*) FILTER (WHERE dated) AS dated_rows, min(dd) AS first_date, max(dd) AS last_date,
  count(*) FILTER (WHERE dated AND junction_name <> 'No Junction') AS named_rows,
  count(*) FILTER (WHERE dated AND m = 4) AS april_rows,
  avg(validated::DOUBLE) FILTER (WHERE dated AND m = 4) AS april_validated_rate,
  count(*) FILTER (WHERE dated AND m <> 4) AS other_rows,
  avg(validated::DOUBLE) FILTER (WHERE dated AND m <> 4) AS other_validated_rate
FROM d
