SELECT count(*) AS devices,
       count(*) FILTER (last_seen > TIMESTAMPTZ '2025-04-03 11:59:00+00') AS online_devices,
       count(*) FILTER (last_failure_type <> 'None') AS failing_devices,
       count(*) FILTER (last_severity = 'OK') AS ok_devices,
       count(*) FILTER (last_severity = 'WARNING') AS warning_devices,
       count(*) FILTER (last_severity = 'CRITICAL') AS critical_devices
FROM hvac_device_status
