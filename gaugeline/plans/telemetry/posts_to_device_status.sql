SELECT device_id,
       count(*) FILTER (NOT is_service) OVER device AS readings,
       count(*) FILTER (is_service) OVER device AS services,
       count(*) FILTER (NOT is_service AND ml_score >= 0.5) OVER device AS alerts,
       server_ts AS last_seen,
       CASE WHEN is_service OR ml_score < 0.4 THEN 'OK' WHEN ml_score < 0.7 THEN 'WARNING' ELSE 'CRITICAL' END
           AS last_severity,
       CASE WHEN is_service THEN 'None' ELSE failure_type END AS last_failure_type
FROM (SELECT *, event_type = 'service' AS is_service FROM {{telemetry_gateway}})
WINDOW device AS (PARTITION BY device_id)
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY server_ts DESC, post_id DESC, event_index DESC) = 1
