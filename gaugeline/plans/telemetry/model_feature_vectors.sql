SELECT f.*, uptime_seconds / 1800 AS uptime_norm,
       delta_temp - 8.6 AS hdf_margin, least(power_w - 3500, 9000 - power_w) AS pwf_margin,
       proc_temp_std_mid * delta_temp_std_mid AS thermal_instability,
       vibration_std_mid * torque_std_mid AS mechanical_instability,
       load_to_temp_ratio_trend_sl AS load_ratio_trend
FROM {{rolling_features}} f JOIN {{device_uptime}} USING (msg_id)
