WITH messages AS MATERIALIZED {{ordered_messages}},
episodes AS (
    SELECT device_id, episode_no, count(*) AS readings, min(server_ts) AS started_at, max(server_ts) AS ended_at,
           min(server_ts) FILTER (failure_type <> 'None') AS first_failure_at
    FROM messages
    WHERE NOT is_service
    GROUP BY ALL)
SELECT e.*, s.server_ts AS serviced_at, s.resolved_failure
FROM episodes e
LEFT JOIN (FROM messages WHERE is_service) s ON s.device_id = e.device_id AND s.episode_no = e.episode_no + 1
