-- Readings with their episode, their number within the device and their twelve signals.
SELECT msg_id, device_id, episode_no, n, air_temp, proc_temp, rpm, torque, vibration,
       proc_temp - air_temp AS delta_temp, torque * rpm * 2 * pi() / 60 AS power_w,
       coalesce(proc_temp - lag(proc_temp) OVER earlier, 0)::DOUBLE AS proc_temp_velocity,
       coalesce(rpm - lag(rpm) OVER earlier, 0)::DOUBLE AS rpm_velocity,
       coalesce(torque - lag(torque) OVER earlier, 0)::DOUBLE AS torque_velocity,
       coalesce(vibration - lag(vibration) OVER earlier, 0)::DOUBLE AS vibration_velocity,
       power_w / (abs(delta_temp) + 0.001) AS load_to_temp_ratio
FROM (SELECT msg_id, device_id, episode_no, n, coalesce(air_temp, 300) AS air_temp,
             coalesce(proc_temp, 310) AS proc_temp, coalesce(rpm, 1538)::DOUBLE AS rpm,
             coalesce(torque, 40) AS torque, coalesce(vibration, 0.03) AS vibration
      FROM {{ordered_messages}}
      WHERE NOT is_service)
WINDOW earlier AS (PARTITION BY device_id, episode_no ORDER BY n)
