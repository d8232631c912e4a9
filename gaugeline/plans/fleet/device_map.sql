SELECT device_id, lat AS latitude, lng AS longitude, last_severity AS severity, last_failure_type, last_seen,
       (CASE WHEN last_failure_type <> 'None' THEN 0.95 WHEN last_severity = 'CRITICAL' THEN 0.85
             WHEN last_severity = 'WARNING' THEN 0.55 ELSE 0.2 END)::DOUBLE AS score
FROM hvac_device_status
WHERE last_seen > TIMESTAMPTZ '2025-04-03 11:59:00+00'
