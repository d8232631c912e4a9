WITH signals AS (
    SELECT sequence_id, step, air_temp, proc_temp, rpm, torque, vibration, delta_temp, power_w,
           coalesce(proc_temp - lag(proc_temp) OVER earlier, 0)::DOUBLE AS proc_temp_velocity,
           coalesce(rpm - lag(rpm) OVER earlier, 0)::DOUBLE AS rpm_velocity,
           coalesce(torque - lag(torque) OVER earlier, 0)::DOUBLE AS torque_velocity,
           coalesce(vibration - lag(vibration) OVER earlier, 0)::DOUBLE AS vibration_velocity
    FROM {{rig_faults}}
    WINDOW earlier AS (PARTITION BY sequence_id ORDER BY step)),
changes AS (
    SELECT sequence_id, step, COLUMNS(* EXCLUDE (sequence_id, step)) - lag(COLUMNS(* EXCLUDE (sequence_id, step)))
               OVER (PARTITION BY sequence_id ORDER BY step) AS "\0"
    FROM signals),
gradients AS (
    SELECT sequence_id, step, avg(COLUMNS(* EXCLUDE (sequence_id, step)))
               OVER (PARTITION BY sequence_id ORDER BY step ROWS 19 PRECEDING) AS "\0_rgrad"
    FROM changes),
spreads AS (
    SELECT sequence_id, step, avg(COLUMNS(* EXCLUDE (sequence_id, step))) OVER recent AS "\0_rmean",
           ifnull(stddev_samp(COLUMNS(* EXCLUDE (sequence_id, step))) OVER recent, 0) AS "\0_rstd"
    FROM signals
    WINDOW recent AS (PARTITION BY sequence_id ORDER BY step ROWS 19 PRECEDING))
SELECT spreads.*, gradients.* EXCLUDE (sequence_id, step),
       10 * step / 1800 AS uptime_norm, least(1, (step + 1) / 20) AS buffer_fill_ratio,
       delta_temp - 8.6 AS hdf_margin, least(power_w - 3500, 9000 - power_w) AS pwf_margin
FROM signals JOIN spreads USING (sequence_id, step) JOIN gradients USING (sequence_id, step)
