SELECT device_id, last_failure_type, last_severity, last_seen,
       row_number() OVER (ORDER BY last_seen DESC, device_id) AS place
FROM hvac_device_status
WHERE last_failure_type <> 'None'
