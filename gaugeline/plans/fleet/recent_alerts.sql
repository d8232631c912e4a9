SELECT (row_number() OVER (ORDER BY ts DESC, id DESC))::INT AS place,
       id, ts, device_id, ml_score, failure_type, severity
FROM hvac_metrics
WHERE (is_pre_failure = 1 OR ml_score >= 0.5) AND ts >= TIMESTAMPTZ '2025-04-03 09:00:00+00'
QUALIFY place <= 100
