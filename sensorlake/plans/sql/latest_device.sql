SELECT user_id, max(device_id) AS device_id, arg_max(device_name, device_id) AS device_name
FROM devices WHERE user_id IS NOT NULL GROUP BY user_id
