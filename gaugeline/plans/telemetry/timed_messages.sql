-- Messages with their `uptime`, counted on from the latest message that set it.
WITH messages AS MATERIALIZED {{ordered_messages}},
settings AS (
    SELECT device_id, n, server_ts, CASE WHEN is_service THEN 0 ELSE coalesce(uptime_seconds, 0) END AS seconds
    FROM messages
    WHERE is_service OR uptime_seconds IS NOT NULL OR n = 1)
SELECT m.*, s.seconds + (epoch_us(m.server_ts) - epoch_us(s.server_ts)) / 1e6 AS uptime
FROM messages m ASOF JOIN settings s ON m.device_id = s.device_id AND m.n >= s.n
