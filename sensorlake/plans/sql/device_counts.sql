SELECT u.user_id, count(d.device_id)::BIGINT AS n_devices
FROM app_users u LEFT JOIN devices d ON d.user_id = u.user_id
GROUP BY u.user_id
