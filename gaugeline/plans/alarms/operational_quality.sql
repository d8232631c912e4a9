WITH judged AS MATERIALIZED {{judged_readings}},
leads AS (
    SELECT timezone('UTC', a.ts)::DATE AS reading_date, avg((epoch_us(f.ts) - epoch_us(a.ts)) / 6e7) AS lead_minutes
    FROM (SELECT device_id, session_id, min(ts) AS ts FROM judged WHERE alarmed GROUP BY ALL) a
    JOIN (SELECT device_id, session_id, min(ts) AS ts FROM hvac_metrics WHERE failure_type <> 'None' GROUP BY ALL) f
      ON f.device_id = a.device_id AND f.session_id IS NOT DISTINCT FROM a.session_id AND a.ts < f.ts
    GROUP BY ALL),
days AS (
    SELECT timezone('UTC', ts)::DATE AS reading_date, count(*) FILTER (alarmed AND positive) AS tp,
           count(*) FILTER (alarmed AND NOT positive) AS fp, count(*) FILTER (positive AND NOT alarmed) AS fn
    FROM judged
    GROUP BY ALL)
SELECT reading_date, tp, fp, fn, tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
       fp / 24 AS false_alarms_per_hour, lead_minutes
FROM days LEFT JOIN leads USING (reading_date)
