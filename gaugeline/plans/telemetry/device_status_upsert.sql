WITH messages AS MATERIALIZED {{timed_messages}},
places AS (
    FROM (SELECT device_id, lat, lng, n AS priority FROM messages WHERE NOT is_service
          UNION ALL SELECT device_id, lat, lng, 0 FROM hvac_device_status
          UNION ALL SELECT device_id, lat, lng, -1 FROM messages WHERE n = 1)
    QUALIFY priority = max(priority) OVER (PARTITION BY device_id))
SELECT s.device_id, p.lat, p.lng, true AS online, last_seen, last_severity, last_failure_type, uptime AS uptime_seconds
FROM {{device_status_stream}} s
JOIN messages m ON m.msg_id = s.last_msg_id
JOIN places p ON p.device_id = s.device_id
UNION ALL
FROM hvac_device_status WHERE device_id NOT IN (SELECT device_id FROM messages)
