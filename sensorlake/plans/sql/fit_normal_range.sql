WITH h AS (
  SELECT * FROM (
    SELECT user_id, device_name, sensor_type, ts, arg_max(value, seq) AS value
    FROM series
    WHERE ts >= TIMESTAMPTZ '2026-03-24 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-31 00:00:00+00'
    GROUP BY user_id, device_name, sensor_type, ts
  ) WHERE value IS NOT NULL AND NOT isnan(value)
), q AS (
  SELECT device_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM h WHERE value <= 40.0 GROUP BY device_name
)
SELECT device_name, q1, q3, greatest(0.0, q1 - 1.5 * (q3 - q1)) AS lower_bound,
       least(40.0, q3 + 1.5 * (q3 - q1)) AS upper_bound, 40.0::DOUBLE AS max_valid_reading
FROM q
