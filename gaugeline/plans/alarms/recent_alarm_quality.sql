WITH board AS (SELECT TIMESTAMPTZ '2025-04-03 09:00:00+00' AS opens, TIMESTAMPTZ '2025-04-03 12:00:00+00' AS closes)
SELECT count(*) FILTER (alarmed AND positive) AS tp,
       count(*) FILTER (alarmed AND NOT positive) AS fp,
       count(*) FILTER (positive AND NOT alarmed) AS fn,
       (SELECT avg(lead_minutes) FROM {{session_lead_times}}, board
        WHERE first_alarm_at > opens AND first_alarm_at <= closes) AS lead_minutes,
       tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
       fp / 3 AS false_alarms_per_hour
FROM {{judged_readings}}, board
WHERE ts > opens AND ts <= closes
