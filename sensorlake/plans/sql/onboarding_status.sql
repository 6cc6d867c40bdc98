WITH c AS (
  SELECT u.user_id,
         (SELECT count(*) FROM devices d WHERE d.user_id = u.user_id) AS nd,
         (SELECT count(*) FROM sensors s JOIN devices d ON s.device_id = d.device_id WHERE d.user_id = u.user_id) AS ns
  FROM app_users u
)
SELECT user_id, nd > 0 AS has_devices, ns > 0 AS has_sensors,
       CASE WHEN nd > 0 AND ns > 0 THEN 'dashboard' WHEN nd > 0 THEN 'add-sensors' ELSE 'add-device' END AS next_step
FROM c
