SELECT * FROM (
  SELECT device_id, user_id, device_status,
         CASE WHEN contains(lower(device_status), 'offline') OR contains(lower(device_status), 'disconnected')
                   OR contains(lower(device_status), 'inactive') THEN 'offline'
              WHEN contains(lower(device_status), 'warning') OR contains(lower(device_status), 'alert')
                   OR contains(lower(device_status), 'maintenance') THEN 'warning'
              ELSE 'live' END AS tone
  FROM devices
) WHERE tone <> 'live'
