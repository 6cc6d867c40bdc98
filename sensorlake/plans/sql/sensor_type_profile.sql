WITH points AS (
  SELECT sensor_type, ts, arg_max(value, seq) AS value FROM series GROUP BY user_id, device_name, sensor_type, ts
), typed AS (
  SELECT regexp_replace(lower(coalesce(sensor_type, '')), '[^\p{L}\p{Nd}]', '', 'g') AS sensor_type, value
  FROM points WHERE isfinite(value)
)
SELECT sensor_type, count(*) AS n_values, min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
  quantile_cont(value, 0.75) AS q3, max(value) AS max_value, count(*) FILTER (value > 40) AS n_above_cap
FROM typed GROUP BY 1
