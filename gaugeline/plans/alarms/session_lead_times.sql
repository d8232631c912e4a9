SELECT device_id, session_id,
       min(ts) FILTER (failure_type = 'None' AND fail_probability IS NOT NULL AND is_pre_failure = 1) AS first_alarm_at,
       min(ts) FILTER (failure_type <> 'None') AS first_failure_at,
       CASE WHEN first_alarm_at < first_failure_at
            THEN (epoch_us(first_failure_at) - epoch_us(first_alarm_at)) / 6e7 END AS lead_minutes
FROM hvac_metrics
GROUP BY device_id, session_id
HAVING coalesce(first_alarm_at, first_failure_at) IS NOT NULL
