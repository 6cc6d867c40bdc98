WITH t AS (
  SELECT user_id,
         CASE WHEN contains(lower(device_status), 'offline') OR contains(lower(device_status), 'disconnected')
                   OR contains(lower(device_status), 'inactive') THEN 'offline'
              WHEN contains(lower(device_status), 'warning') OR contains(lower(device_status), 'alert')
                   OR contains(lower(device_status), 'maintenance') THEN 'warning'
              ELSE 'live' END AS tone
  FROM devices WHERE user_id IS NOT NULL
)
SELECT user_id, count(*)::BIGINT AS n_total,
       count(*) FILTER (WHERE tone = 'offline')::BIGINT AS n_offline,
       count(*) FILTER (WHERE tone = 'warning')::BIGINT AS n_warning,
       count(*) FILTER (WHERE tone <> 'live')::BIGINT AS n_alerting
FROM t GROUP BY user_id
