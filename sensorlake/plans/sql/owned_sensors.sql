WITH req AS (
  SELECT r.seq, r.user_id, r.device_id,
         EXISTS (SELECT 1 FROM devices d WHERE d.device_id = r.device_id AND d.user_id = r.user_id) AS owned
  FROM registry_ops r WHERE r.op = 'list_sensors'
)
SELECT DISTINCT req.seq, CASE WHEN owned THEN 'ok' ELSE 'not_found' END AS status,
       CASE WHEN owned THEN s.sensor_id END AS sensor_id, CASE WHEN owned THEN s.name END AS name,
       CASE WHEN owned THEN s.sensor_type END AS sensor_type, CASE WHEN owned THEN s.location END AS location
FROM req LEFT JOIN sensors s ON s.device_id = req.device_id
