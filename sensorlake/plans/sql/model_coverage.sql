WITH h AS (
  SELECT * FROM (
    SELECT user_id, device_name, sensor_type, ts, arg_max(value, seq) AS value
    FROM series
    WHERE ts >= TIMESTAMPTZ '2026-03-24 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-31 00:00:00+00'
    GROUP BY user_id, device_name, sensor_type, ts
  ) WHERE value IS NOT NULL AND NOT isnan(value)
), c AS (
  SELECT device_name, count(*) AS n_rows, count(*) FILTER (WHERE value <= 40.0) AS n_capped FROM h GROUP BY device_name
), q AS (
  SELECT device_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM h WHERE value <= 40.0 AND device_name IN (SELECT device_name FROM c WHERE n_rows >= 50) GROUP BY device_name
), r AS (
  SELECT device_name, greatest(0.0, q1 - 1.5 * (q3 - q1)) AS lo, least(40.0, q3 + 1.5 * (q3 - q1)) AS hi FROM q
), t AS (
  SELECT h.device_name, count(*) AS n_train FROM h JOIN r ON h.device_name = r.device_name
  WHERE h.value BETWEEN r.lo AND r.hi GROUP BY h.device_name
), s AS (
  SELECT c.device_name, c.n_rows,
         CASE WHEN c.n_rows < 50 THEN 'too_few_rows' WHEN c.n_capped = 0 THEN 'empty_after_cap'
              WHEN coalesce(t.n_train, 0) = 0 THEN 'empty_after_iqr' ELSE 'ok' END AS status
  FROM c LEFT JOIN t ON c.device_name = t.device_name
)
SELECT status, count(*)::BIGINT AS n_devices, sum(n_rows)::BIGINT AS n_rows FROM s GROUP BY status
