WITH latest AS (
  SELECT violation_id, arg_max(junction_name, received_at) AS jn, arg_max(created_datetime, received_at) AS cd,
         count(*) FILTER (WHERE junction_name IS NULL AND received_at = (SELECT NULL)) AS unused
  FROM violation_feed GROUP BY violation_id
), last_msg AS (
  SELECT f.violation_id, f.junction_name, f.created_datetime FROM violation_feed f
  JOIN (SELECT violation_id, max(received_at) AS r FROM violation_feed GROUP BY violation_id) m
    ON f.violation_id = m.violation_id AND f.received_at = m.r
  QUALIFY row_number() OVER (PARTITION BY f.violation_id) = 1
), placed AS (
  SELECT violation_id, coalesce(junction_name, 'No Junction') AS junction_name,
    CASE WHEN regexp_full_match(created_datetime, '(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|\+00:00)?')
         THEN date_trunc('hour', try_strptime(substr(created_datetime, 1, 10) || ' ' || substr(created_datetime, 12, 8),
                                              '%Y-%m-%d %H:%M:%S')) END AS hour_bucket
  FROM last_msg
)
SELECT junction_name, hour_bucket, count(*) AS tickets FROM placed WHERE hour_bucket IS NOT NULL GROUP BY ALL
