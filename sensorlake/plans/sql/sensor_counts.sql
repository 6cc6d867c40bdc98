SELECT u.user_id, count(s.sensor_id)::BIGINT AS n_sensors
FROM app_users u
LEFT JOIN devices d ON d.user_id = u.user_id
LEFT JOIN sensors s ON s.device_id = d.device_id
GROUP BY u.user_id
