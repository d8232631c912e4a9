SELECT device_id, (row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, id DESC))::INT AS place, id, ts,
       round(air_temp::VARCHAR::DECIMAL(36, 20) - 273.15, 1)::DOUBLE AS air_c,
       round(proc_temp::VARCHAR::DECIMAL(36, 20) - 273.15, 1)::DOUBLE AS proc_c,
       rpm,
       round(torque::VARCHAR::DECIMAL(36, 20), 1)::DOUBLE AS torque_nm,
       round(vibration::VARCHAR::DECIMAL(36, 20), 3)::DOUBLE AS vibration,
       round(ml_score::VARCHAR::DECIMAL(36, 20), 3)::DOUBLE AS ml_score,
       failure_type, severity
FROM hvac_metrics
WHERE ts >= TIMESTAMPTZ '2025-04-03 09:00:00+00'
QUALIFY place <= 200
