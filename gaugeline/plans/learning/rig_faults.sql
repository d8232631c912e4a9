-- Distinct rig readings with their derived signals and the faults under each generation of rules.
WITH readings AS (
    SELECT DISTINCT *, proc_temp - air_temp AS delta_temp, torque * rpm * 2 * pi() / 60 AS power_w FROM sensor_runs),
rules AS (
    SELECT *, if(delta_temp < 8.6 AND rpm < 1380, 'HDF', NULL) AS heat,
           if(power_w < 3500 OR power_w > 9000, 'PWF', NULL) AS power,
           if(tool_wear * torque > CASE product_type WHEN 'H' THEN 11000 WHEN 'M' THEN 12000 ELSE 13000 END, 'OSF', NULL)
               AS strain,
           if(tool_wear BETWEEN 200 AND 240, 'TWF', NULL) AS wear,
           if(torque > 60 OR delta_temp > 13.5, 'CLOG', NULL) AS clog,
           if(torque > 45 OR delta_temp > 13.5, 'CLOG', NULL) AS strict_clog,
           if(vibration > 0.8, 'BEARING', NULL) AS bearing
    FROM readings)
SELECT *, coalesce(nullif(concat_ws(',', heat, power, strain, wear), ''), 'None') AS wear_rules,
       coalesce(nullif(concat_ws(',', heat, power, clog, bearing), ''), 'None') AS standard_rules,
       coalesce(nullif(concat_ws(',', heat, power, strict_clog, bearing), ''), 'None') AS strict_rules
FROM rules
