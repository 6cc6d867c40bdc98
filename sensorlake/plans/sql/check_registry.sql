SELECT DISTINCT * FROM (
  SELECT 'app_users' AS table_name, user_id AS key_value, 'duplicate_key' AS problem, NULL::VARCHAR AS "column"
    FROM app_users GROUP BY user_id HAVING count(*) > 1
  UNION ALL SELECT 'devices', device_id, 'duplicate_key', NULL FROM devices GROUP BY device_id HAVING count(*) > 1
  UNION ALL SELECT 'sensors', sensor_id, 'duplicate_key', NULL FROM sensors GROUP BY sensor_id HAVING count(*) > 1
  UNION ALL SELECT 'devices', device_id, 'orphan', 'user_id' FROM devices d
    WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = d.user_id)
  UNION ALL SELECT 'sensors', sensor_id, 'orphan', 'device_id' FROM sensors s
    WHERE NOT EXISTS (SELECT 1 FROM devices d WHERE d.device_id = s.device_id)
  UNION ALL SELECT 'app_users', user_id, 'null_required', 'user_name' FROM app_users WHERE user_name IS NULL
  UNION ALL SELECT 'app_users', user_id, 'null_required', 'email' FROM app_users WHERE email IS NULL
  UNION ALL SELECT 'sensors', sensor_id, 'null_required', 'name' FROM sensors WHERE name IS NULL
  UNION ALL SELECT 'sensors', sensor_id, 'null_required', 'sensor_type' FROM sensors WHERE sensor_type IS NULL
  UNION ALL SELECT 'app_users', user_id, 'too_long', 'user_name' FROM app_users WHERE length(user_name) > 255
  UNION ALL SELECT 'app_users', user_id, 'too_long', 'email' FROM app_users WHERE length(email) > 255
  UNION ALL SELECT 'app_users', user_id, 'too_long', 'address' FROM app_users WHERE length(address) > 255
  UNION ALL SELECT 'app_users', user_id, 'too_long', 'phone' FROM app_users WHERE length(phone) > 255
  UNION ALL SELECT 'devices', device_id, 'too_long', 'device_name' FROM devices WHERE length(device_name) > 255
  UNION ALL SELECT 'devices', device_id, 'too_long', 'device_status' FROM devices WHERE length(device_status) > 10
  UNION ALL SELECT 'sensors', sensor_id, 'too_long', 'sensor_type' FROM sensors WHERE length(sensor_type) > 50
)
