SELECT sequence_id, step, 10 * step AS t_seconds, anomaly_mode, failure_type,
       (failure_type <> 'None')::INT AS has_failure, rul_seconds,
       CASE WHEN has_failure = 1 THEN 2 WHEN rul_seconds <= 500 THEN 1 ELSE 0 END AS label
FROM {{provoked_faults}}
WHERE anomaly_mode = 'NONE' OR step <= fault_step + 20
