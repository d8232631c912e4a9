SELECT device_id, id, ts, ml_score, severity, rpm,
       CASE failure_type WHEN 'HDF' THEN 1 WHEN 'PWF' THEN 2 WHEN 'OSF' THEN 3 WHEN 'TWF' THEN 4 ELSE 0 END
           AS failure_code
FROM {{newest_readings}}
