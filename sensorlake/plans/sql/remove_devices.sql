SELECT r.seq, r.device_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM devices d WHERE d.device_id = r.device_id) THEN 'not_found'
            WHEN EXISTS (SELECT 1 FROM sensors s WHERE s.device_id = r.device_id) THEN 'has_sensors'
            ELSE 'removed' END AS status
FROM registry_ops r WHERE r.op = 'remove_device'
