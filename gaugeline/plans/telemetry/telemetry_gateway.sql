SELECT post_id, event_index, event ->> 'device_id' AS device_id,
       TRY_CAST(event ->> 'lat' AS DOUBLE) AS lat, TRY_CAST(event ->> 'lng' AS DOUBLE) AS lng,
       TRY_CAST(event ->> 'air_temp' AS DOUBLE) AS air_temp, TRY_CAST(event ->> 'proc_temp' AS DOUBLE) AS proc_temp,
       TRY_CAST(event ->> 'rpm' AS INT) AS rpm, TRY_CAST(event ->> 'torque' AS DOUBLE) AS torque,
       TRY_CAST(event ->> 'vibration' AS DOUBLE) AS vibration, TRY_CAST(event ->> 'ml_score' AS DOUBLE) AS ml_score,
       event ->> 'failure_type' AS failure_type, event ->> 'severity' AS severity, event ->> 'ts' AS ts,
       coalesce(event ->> 'event_type', 'telemetry') AS event_type,
       TRY_CAST(event ->> 'uptime_seconds' AS DOUBLE) AS uptime_seconds,
       event ->> 'session_id' AS session_id, event ->> 'resolved_failure' AS resolved_failure,
       TRY_CAST(event ->> 'delta_temp' AS DOUBLE) AS delta_temp, TRY_CAST(event ->> 'power_w' AS DOUBLE) AS power_w,
       received_at AS server_ts
FROM {{posted_events}}
WHERE post_id NOT IN (SELECT post_id FROM {{telemetry_rejections}})
