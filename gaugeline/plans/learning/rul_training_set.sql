SELECT sequence_id, step, 10 * step AS t_seconds, wear_rules AS failure_type, (wear_rules <> 'None')::INT AS has_failure,
       greatest(0, 10 * (fault_step - step)) AS rul_seconds
FROM (SELECT *, min(step) FILTER (wear_rules <> 'None') OVER (PARTITION BY sequence_id) AS fault_step
      FROM {{rig_faults}}
      WHERE tool_wear IS NOT NULL)
WHERE step <= fault_step + 5
