WITH points AS (
  SELECT user_id, device_name, sensor_type, ts, arg_max(value, seq) AS value FROM series GROUP BY ALL
)
SELECT user_id, device_name, sensor_type, to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS hour,
  count(*) AS n_points, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, arg_max(value, ts) AS last_value
FROM points WHERE NOT isnan(value)
GROUP BY ALL
