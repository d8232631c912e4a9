SELECT sequence_id, step, rul_seconds,
       CASE WHEN failure_type <> 'None' THEN 2 WHEN rul_seconds <= 300 THEN 1 ELSE 0 END AS label,
       coalesce(proc_temp - lag(proc_temp) OVER earlier, 0)::DOUBLE AS proc_temp_velocity,
       coalesce(rpm - lag(rpm) OVER earlier, 0)::DOUBLE AS rpm_velocity,
       coalesce(torque - lag(torque) OVER earlier, 0)::DOUBLE AS torque_velocity,
       coalesce(vibration - lag(vibration) OVER earlier, 0)::DOUBLE AS vibration_velocity,
       least(1, (step + 1) / 20) AS buffer_fill_ratio
FROM {{provoked_faults}}
WHERE anomaly_mode = 'NONE' OR step <= fault_step + 5
WINDOW earlier AS (PARTITION BY sequence_id ORDER BY step)
