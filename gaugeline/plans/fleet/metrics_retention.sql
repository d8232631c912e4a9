SELECT device_id, timezone('UTC', ts)::DATE AS reading_date,
       count(*) AS kept_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM hvac_metrics
WHERE ts >= TIMESTAMPTZ '2025-03-27 12:00:00+00'
GROUP BY ALL
