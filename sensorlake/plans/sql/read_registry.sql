SELECT 'app_users' AS table_name, count(*)::BIGINT AS n_rows, count(DISTINCT user_id)::BIGINT AS n_keys FROM app_users
UNION ALL SELECT 'devices', count(*), count(DISTINCT device_id) FROM devices
UNION ALL SELECT 'sensors', count(*), count(DISTINCT sensor_id) FROM sensors
