SELECT DISTINCT topic, partition_no, msg_offset, broker_ts AS created_at, payload, json_valid(payload) AS is_json
FROM topic_messages
WHERE topic IN ('login_events', 'click_events', 'purchase_events', 'traffic_events', 'route_events', 'commute_events')
  AND payload IS NOT NULL
