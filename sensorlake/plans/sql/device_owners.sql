SELECT d.device_id, d.device_name, d.user_id, u.user_name, u.email
FROM devices d JOIN app_users u ON d.user_id = u.user_id
