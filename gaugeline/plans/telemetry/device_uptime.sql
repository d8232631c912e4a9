SELECT msg_id, device_id, uptime AS uptime_seconds, m.uptime_seconds IS NOT NULL AS reported
FROM {{timed_messages}} m
WHERE NOT is_service
