SELECT id, device_id, row_number() OVER (PARTITION BY device_id ORDER BY ts, id) AS point_no, ts, ml_score,
       air_temp - 273.15 AS air_c, proc_temp - 273.15 AS proc_c, rpm, torque, vibration
FROM hvac_metrics
WHERE ts >= TIMESTAMPTZ '2025-04-03 09:00:00+00'
