SELECT device_id, msg_id AS last_msg_id, server_ts AS last_seen, server_ts + INTERVAL 60 SECOND AS offline_at,
       lead(server_ts) OVER (PARTITION BY device_id ORDER BY n) AS back_at,
       NOT is_service AND coalesce(failure_type <> 'None', false) AS was_failing
FROM {{ordered_messages}}
QUALIFY coalesce(back_at > offline_at, offline_at <= TIMESTAMPTZ '2025-04-04 02:00:00+00')
