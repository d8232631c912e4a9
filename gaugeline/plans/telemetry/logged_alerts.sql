-- The alert log without its raw events, whose layout is free.
SELECT msg_id, m.device_id, server_ts, lat, lng, ml_score, coalesce(failure_type, 'None') AS failure_type,
       CASE WHEN ml_score >= 0.7 THEN 'CRITICAL' ELSE 'WARNING' END AS severity, streak >= 3 AS confirmed
FROM {{ordered_messages}} m JOIN {{streak_alarms}} USING (msg_id)
WHERE ml_score >= 0.5
