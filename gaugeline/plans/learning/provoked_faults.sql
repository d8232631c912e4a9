-- Rig readings with their sequence's first provoked fault and the seconds left until it.
SELECT *, min(step) FILTER (failure_type <> 'None') OVER (PARTITION BY sequence_id) AS fault_step,
       if(anomaly_mode = 'NONE', 9999, greatest(0, 10 * (fault_step - step))) AS rul_seconds
FROM (SELECT *, if(anomaly_mode = 'NONE', 'None', standard_rules) AS failure_type FROM {{rig_faults}})
