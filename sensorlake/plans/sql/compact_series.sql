SELECT user_id, device_name, sensor_type, ts, arg_max(value, seq) AS value,
       CAST(timezone('UTC', ts) AS DATE) AS event_date, max(seq) AS seq
FROM series GROUP BY user_id, device_name, sensor_type, ts
