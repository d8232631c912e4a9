SELECT DISTINCT topic, partition_no, msg_offset,
       CASE WHEN topic NOT IN ('login_events', 'click_events', 'purchase_events', 'traffic_events', 'route_events',
                               'commute_events', 'hvac_telemetry', 'hvac_status') THEN 'unknown_topic'
            WHEN payload IS NULL THEN 'no_payload'
            WHEN NOT json_valid(payload) THEN 'not_json'
            WHEN json_type(TRY_CAST(payload AS JSON)) <> 'OBJECT' THEN 'not_object' END AS reason,
       payload, broker_ts
FROM topic_messages
WHERE reason IS NOT NULL
