-- The scored ticket table: parsed lists and times, normalised names, impact inputs and cis.
WITH parsed AS (
  SELECT
    violation_id,
    CASE WHEN regexp_full_match(created_datetime, '(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|\+00:00)?')
         THEN try_strptime(substr(created_datetime, 1, 10) || ' ' || substr(created_datetime, 12, 8), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(coalesce(TRY_CAST(rpad(substr(regexp_extract(created_datetime, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT), 0))
    END AS created_ts,
    latitude, longitude,
    coalesce(junction_name, 'No Junction') AS junction_name,
    CASE WHEN vehicle_type IS NULL THEN 'UNKNOWN'
         ELSE regexp_replace(upper(vehicle_type), '^\s+|\s+$', '', 'g') END AS vehicle_type,
    CASE WHEN violation_type IS NULL THEN []::VARCHAR[]
         WHEN regexp_full_match(violation_type, '\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]')
         THEN list_transform(regexp_extract_all(violation_type, '''[^'']*''|"[^"]*"', 0), lambda x: substr(x, 2, length(x) - 2))
         ELSE [violation_type] END AS violation_types,
    CASE WHEN offence_code IS NULL THEN []::VARCHAR[]
         WHEN regexp_full_match(offence_code, '\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]')
         THEN list_transform(regexp_extract_all(offence_code, '''[^'']*''|"[^"]*"', 0), lambda x: substr(x, 2, length(x) - 2))
         ELSE [offence_code] END AS offence_codes,
    police_station, center_code, hour_ist, weekday_num, month, weekend, peak_hour, day_of_week,
    coalesce(upper(data_sent_to_scita) IN ('TRUE', '1'), false) AS validated
  FROM violations
), flagged AS (
  SELECT *,
    CASE vehicle_type WHEN 'TANKER' THEN 3.0 WHEN 'BUS' THEN 2.5 WHEN 'TRUCK' THEN 2.5 WHEN 'LGV' THEN 2.0
      WHEN 'HGV' THEN 2.0 WHEN 'MINI TRUCK' THEN 2.0 WHEN 'MAXI-CAB' THEN 1.8 WHEN 'PASSENGER AUTO' THEN 1.5
      WHEN 'GOODS AUTO' THEN 1.5 WHEN 'AUTO' THEN 1.5 WHEN 'CAR' THEN 1.0 WHEN 'MOPED' THEN 0.6
      WHEN 'SCOOTER' THEN 0.5 WHEN 'MOTOR CYCLE' THEN 0.5 WHEN 'CYCLE' THEN 0.3 ELSE 1.0 END::DOUBLE AS vehicle_weight,
    CASE WHEN lower(regexp_replace(junction_name, '^\s+|\s+$', '', 'g')) IN ('no junction', '', 'nan') THEN 0 ELSE 1 END
      AS near_junction,
    CASE WHEN len(list_filter(violation_types, lambda x: contains(upper(x), 'CROSSING'))) > 0 THEN 1 ELSE 0 END AS near_crossing,
    CASE WHEN len(list_filter(violation_types, lambda x: contains(upper(x), 'MAIN ROAD'))) > 0 THEN 1 ELSE 0 END AS main_road
  FROM parsed
), factors AS (
  SELECT *,
    CASE WHEN near_junction = 1 AND near_crossing = 1 THEN 1.0 WHEN near_junction = 1 THEN 0.8
         WHEN near_crossing = 1 THEN 0.6 WHEN main_road = 1 THEN 0.5 ELSE 0.3 END::DOUBLE AS prox_score,
    ((CASE WHEN hour_ist IS NULL THEN 1.0 WHEN hour_ist IN (8, 9, 10, 17, 18, 19, 20) THEN 1.5
          WHEN hour_ist IN (6, 7, 21) THEN 1.2 WHEN hour_ist < 6 OR hour_ist >= 22 THEN 0.6 ELSE 1.0 END)
      * (CASE WHEN coalesce(weekend, 0) = 1 THEN 0.85 ELSE 1.0 END))::DOUBLE AS time_mult
  FROM flagged
)
SELECT * EXCLUDE (raw),
  round_even(raw / max(raw) OVER () * 10.0 * 10000, 0) / 10000 AS cis
FROM (SELECT *, prox_score * vehicle_weight * time_mult AS raw FROM factors)
