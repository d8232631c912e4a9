WITH gauged AS MATERIALIZED (FROM {{rig_faults}} WHERE tool_wear IS NOT NULL),
signals AS (
    SELECT sequence_id, step, air_temp, proc_temp, rpm, torque, tool_wear, vibration, delta_temp, power_w FROM gauged),
changes AS (
    SELECT sequence_id, step, COLUMNS(* EXCLUDE (sequence_id, step)) - lag(COLUMNS(* EXCLUDE (sequence_id, step)))
               OVER (PARTITION BY sequence_id ORDER BY step) AS "\0"
    FROM signals),
gradients AS (
    SELECT sequence_id, step, avg(COLUMNS(* EXCLUDE (sequence_id, step)))
               OVER (PARTITION BY sequence_id ORDER BY step ROWS 2 PRECEDING) AS "\0_rgrad"
    FROM changes),
spreads AS (
    SELECT sequence_id, step, avg(COLUMNS(* EXCLUDE (sequence_id, step))) OVER recent AS "\0_rmean",
           ifnull(stddev_samp(COLUMNS(* EXCLUDE (sequence_id, step))) OVER recent, 0) AS "\0_rstd"
    FROM signals
    WINDOW recent AS (PARTITION BY sequence_id ORDER BY step ROWS 2 PRECEDING))
SELECT spreads.*, gradients.* EXCLUDE (sequence_id, step),
       (dense_rank() OVER (ORDER BY product_type) - 1)::INT AS product_type_enc,
       if(max(step) OVER (PARTITION BY sequence_id) > 0, step / max(step) OVER (PARTITION BY sequence_id), 0) AS step_norm,
       delta_temp - 8.6 AS hdf_margin, least(power_w - 3500, 9000 - power_w) AS pwf_margin,
       CASE product_type WHEN 'L' THEN 13000 WHEN 'M' THEN 12000 WHEN 'H' THEN 11000 END - tool_wear * torque
           AS osf_margin,
       (200 - tool_wear)::DOUBLE AS twf_margin,
       proc_temp_rgrad AS proc_temp_rate, rpm_rgrad AS rpm_rate, torque_rgrad AS torque_rate,
       vibration_rgrad AS vibration_rate
FROM gauged JOIN spreads USING (sequence_id, step) JOIN gradients USING (sequence_id, step)
