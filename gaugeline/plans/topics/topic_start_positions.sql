WITH records AS (
    SELECT DISTINCT topic, partition_no, msg_offset, broker_ts,
           CASE WHEN topic IN ('hvac_telemetry', 'hvac_status') THEN 'latest'
                WHEN topic IN ('login_events', 'click_events', 'purchase_events', 'traffic_events', 'route_events',
                               'commute_events') THEN 'earliest' END AS start_mode
    FROM topic_messages),
marked AS (
    SELECT *, coalesce(msg_offset > max(msg_offset)
                  FILTER (start_mode = 'latest' AND broker_ts < TIMESTAMPTZ '2025-04-03 18:00:00+00')
                  OVER (PARTITION BY topic, partition_no), true) AS is_read
    FROM records
    WHERE start_mode IS NOT NULL)
SELECT topic, partition_no, start_mode,
       count(*) FILTER (is_read) AS records_read, count(*) FILTER (NOT is_read) AS records_skipped,
       min(msg_offset) FILTER (is_read) AS first_offset, max(msg_offset) + 1 AS next_offset
FROM marked
GROUP BY ALL
