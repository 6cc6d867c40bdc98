SELECT * FROM (
  SELECT user_id, device_name, sensor_type, ts, arg_max(value, seq) AS value
  FROM series
  WHERE ts >= TIMESTAMPTZ '2026-03-24 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-31 00:00:00+00'
  GROUP BY user_id, device_name, sensor_type, ts
) WHERE value IS NOT NULL AND NOT isnan(value)
