SELECT device_id,
       count(*) FILTER ((is_pre_failure = 1 OR ml_score >= 0.5) AND ts > TIMESTAMPTZ '2025-04-03 11:00:00+00') AS alerts
FROM hvac_device_status LEFT JOIN hvac_metrics USING (device_id)
GROUP BY device_id
