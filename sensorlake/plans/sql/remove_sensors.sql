SELECT r.seq, r.sensor_id,
       CASE WHEN EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = r.sensor_id) THEN 'removed' ELSE 'not_found' END AS status
FROM registry_ops r WHERE r.op = 'remove_sensor'
