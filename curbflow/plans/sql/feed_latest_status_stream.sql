SELECT violation_id, max(received_at)::TIMESTAMP AS last_received_at,
  coalesce(upper(arg_max(data_sent_to_scita, received_at)) IN ('TRUE', '1'), false) AS validated,
  count(DISTINCT received_at) AS messages
FROM violation_feed GROUP BY violation_id
