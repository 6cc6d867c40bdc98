WITH uk AS (SELECT DISTINCT user_id AS k FROM registry_ops WHERE user_id IS NOT NULL),
     dk AS (SELECT DISTINCT device_id AS k FROM registry_ops WHERE device_id IS NOT NULL)
SELECT 'device_by_owner' AS kind, uk.k AS lookup_key, d.device_id AS row_id FROM devices d JOIN uk ON d.user_id = uk.k
UNION ALL
SELECT 'sensor_by_device', dk.k, s.sensor_id FROM sensors s JOIN dk ON s.device_id = dk.k
UNION ALL
SELECT 'user_by_id', uk.k, u.user_id FROM app_users u JOIN uk ON u.user_id = uk.k
