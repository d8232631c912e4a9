SELECT device_id, msg_id AS last_msg_id, server_ts AS last_seen,
       CASE WHEN is_service THEN 'OK' WHEN ml_score >= 0.7 THEN 'CRITICAL' WHEN ml_score >= 0.4 THEN 'WARNING'
            ELSE 'OK' END AS last_severity,
       CASE WHEN is_service THEN 'None' ELSE coalesce(failure_type, 'None') END AS last_failure_type
FROM {{ordered_messages}}
QUALIFY n = max(n) OVER (PARTITION BY device_id)
