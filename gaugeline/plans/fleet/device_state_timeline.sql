SELECT device_id, date_trunc('minute', ts) AS minute_start,
       min(CASE WHEN failure_type = 'None' THEN 1 ELSE 0 END) AS working
FROM hvac_metrics
WHERE ts >= TIMESTAMPTZ '2025-04-03 09:00:00+00'
GROUP BY ALL
