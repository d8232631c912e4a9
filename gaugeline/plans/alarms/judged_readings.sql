-- Scored, healthy readings with the label of their session's next failure within 500 seconds, if there is one.
SELECT r.id, r.device_id, r.session_id, r.ts, r.fail_probability AS probability,
       r.is_pre_failure IS NOT DISTINCT FROM 1 AS alarmed,
       first(f.failure_type ORDER BY f.ts, f.id) AS next_failure, count(f.id) > 0 AS positive
FROM (FROM hvac_metrics WHERE failure_type = 'None' AND fail_probability IS NOT NULL) r
LEFT JOIN (FROM hvac_metrics WHERE failure_type <> 'None') f
       ON f.device_id = r.device_id AND f.session_id IS NOT DISTINCT FROM r.session_id
      AND f.ts > r.ts AND f.ts <= r.ts + INTERVAL 500 SECOND
GROUP BY ALL
