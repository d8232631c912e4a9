WITH messages AS MATERIALIZED (
    SELECT partition_no, msg_offset, broker_ts,
           coalesce(CASE WHEN json_type(doc, '$.device_id') = 'VARCHAR' THEN doc ->> 'device_id' END, 'unknown')
               AS device_id,
           coalesce(CASE WHEN json_type(doc, '$.failure_type') = 'VARCHAR' THEN doc ->> 'failure_type' END, 'None')
               AS failure_type,
           coalesce(CASE WHEN json_type(doc, '$.ml_score') <> 'VARCHAR' THEN TRY_CAST(doc ->> 'ml_score' AS DOUBLE) END, 0)
               AS ml_score,
           CASE WHEN json_type(doc, '$.uptime_seconds') <> 'VARCHAR' THEN TRY_CAST(doc ->> 'uptime_seconds' AS DOUBLE) END
               AS reported,
           CASE WHEN json_type(doc, '$.ts') = 'VARCHAR' THEN doc ->> 'ts' END AS clock,
           (doc ->> 'event_type') IS NOT DISTINCT FROM 'service' AS is_service,
           row_number() OVER (PARTITION BY device_id ORDER BY broker_ts, partition_no, msg_offset) AS n
    FROM (SELECT DISTINCT *, TRY_CAST(payload AS JSON) AS doc FROM topic_messages WHERE topic = 'hvac_telemetry')
    WHERE json_type(doc) = 'OBJECT'),
settings AS (
    SELECT device_id, n, broker_ts AS since, CASE WHEN is_service THEN 0 ELSE coalesce(reported, 0) END AS seconds
    FROM messages
    WHERE is_service OR reported IS NOT NULL OR n = 1)
SELECT partition_no, msg_offset, m.device_id,
       CASE WHEN clock IS NULL THEN broker_ts
            WHEN regexp_matches(clock, 'T.*(Z|[+-][0-9:]+)$') THEN TRY_CAST(clock AS TIMESTAMPTZ) END AS ts,
       ml_score, failure_type,
       CASE WHEN ml_score >= 0.7 THEN 'CRITICAL' WHEN ml_score >= 0.4 THEN 'WARNING' ELSE 'OK' END AS severity,
       seconds + (epoch_us(broker_ts) - epoch_us(since)) / 1e6 AS uptime_seconds, ml_score >= 0.5 AS alerted
FROM messages m ASOF JOIN settings s ON m.device_id = s.device_id AND m.n >= s.n
WHERE NOT is_service AND ts IS NOT NULL
