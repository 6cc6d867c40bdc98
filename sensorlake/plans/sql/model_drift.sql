WITH points AS (
  SELECT device_name, ts, arg_max(value, seq) AS value FROM series GROUP BY user_id, device_name, sensor_type, ts
), samples AS (
  SELECT device_name, value, ts >= TIMESTAMPTZ '2026-03-24 00:00:00Z' AS later
  FROM points
  WHERE isfinite(value) AND ts >= TIMESTAMPTZ '2026-03-17 00:00:00Z' AND ts < TIMESTAMPTZ '2026-03-31 00:00:00Z'
), sizes AS (
  SELECT device_name, count(*) FILTER (NOT later) AS n_trained, count(*) FILTER (later) AS n_new,
    median(value) FILTER (later) - median(value) FILTER (NOT later) AS shift
  FROM samples GROUP BY 1
), steps AS (
  SELECT device_name, count(*) FILTER (NOT later) OVER up_to AS old_up_to, count(*) FILTER (later) OVER up_to AS new_up_to
  FROM samples WINDOW up_to AS (PARTITION BY device_name ORDER BY value RANGE UNBOUNDED PRECEDING)
), apart AS (
  SELECT device_name, n_trained, n_new, max(abs(old_up_to * n_new - new_up_to * n_trained)) / (n_trained * n_new)::DOUBLE AS distance, shift
  FROM steps JOIN sizes USING (device_name) WHERE n_trained > 0 AND n_new > 0 GROUP BY device_name, n_trained, n_new, shift
)
SELECT *, distance > 1.36 * sqrt((n_trained + n_new) / (n_trained * n_new)::DOUBLE) AS drifted FROM apart
