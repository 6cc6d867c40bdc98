WITH first_loc AS (
  SELECT device_id, arg_min_null(location, sensor_id) AS location FROM sensors GROUP BY device_id
), first_ip AS (
  SELECT device_id, arg_min(ip_address, sensor_id) AS ip_address FROM sensors
  WHERE ip_address IS NOT NULL AND NOT regexp_full_match(ip_address, '\s*') GROUP BY device_id
)
SELECT d.user_id, CAST(d.device_id AS VARCHAR) AS id, d.device_name AS name, 'Smart Device' AS type,
       coalesce(l.location, 'Unknown location') AS location, coalesce(i.ip_address, 'Unavailable') AS ip_address,
       coalesce(d.device_status, 'Online') AS status
FROM devices d LEFT JOIN first_loc l ON l.device_id = d.device_id LEFT JOIN first_ip i ON i.device_id = d.device_id
WHERE d.user_id IS NOT NULL
