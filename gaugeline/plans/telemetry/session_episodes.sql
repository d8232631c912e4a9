WITH messages AS MATERIALIZED {{ordered_messages}},
episodes AS MATERIALIZED (
    SELECT device_id, session_id, min(n) AS n, count(*) AS readings, min(server_ts) AS started_at,
           max(server_ts) AS ended_at, min(server_ts) FILTER (failure_type <> 'None') AS first_failure_at
    FROM messages
    WHERE NOT is_service
    GROUP BY device_id, session_id, CASE WHEN session_id IS NULL THEN episode_no END),
repairs AS (
    SELECT device_id, n, 'service' AS repaired_by, server_ts AS repaired_at FROM messages WHERE is_service
    UNION ALL SELECT device_id, n, 'new_session', started_at FROM episodes)
SELECT e.* EXCLUDE (n), row_number() OVER (PARTITION BY e.device_id ORDER BY e.n) - 1 AS episode_no,
       repaired_by, repaired_at
FROM episodes e ASOF LEFT JOIN repairs r ON r.device_id = e.device_id AND r.n > e.n
