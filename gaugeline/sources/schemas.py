"""Declared schemas of the input tables. Nothing is inferred, so opening a table starts no job."""

SCHEMAS = {
    "topic_messages": """
        msg_offset bigint, topic string, partition_no int, msg_key string, payload string, broker_ts timestamp""",
    "shop_events": "id bigint, topic string, payload string, created_at timestamp",
    "traffic_events": "id bigint, payload string, created_at timestamp",
    "commute_events": "id bigint, commute_id bigint, payload string, created_at timestamp",
    "road_responses": """
        response_id bigint, api string, nazwa string, kierunek string, lat double, lon double,
        http_status int, body string, polled_at timestamp""",
    "agent_actions": """
        id bigint, decided_at timestamp, decision string, conversion_rate double, revenue_15min double,
        active_users int, price_factor double, reasoning string, agent_id string""",
    "telemetry_posts": "post_id bigint, endpoint string, body string, received_at timestamp",
    "hvac_telemetry": """
        msg_id bigint, device_id string, ts string, event_type string, lat double, lng double,
        air_temp double, proc_temp double, rpm int, torque double, vibration double, ml_score double,
        failure_type string, severity string, uptime_seconds double, session_id string,
        resolved_failure string, delta_temp double, power_w double, server_ts timestamp""",
    "hvac_metrics": """
        id bigint, device_id string, ts timestamp, server_ts timestamp, lat double, lng double,
        air_temp double, proc_temp double, rpm int, torque double, vibration double, ml_score double,
        failure_type string, severity string, app_severity string, is_pre_failure int,
        fail_probability double, uptime_seconds double, session_id string""",
    "hvac_device_status": """
        device_id string, lat double, lng double, online boolean, last_seen timestamp,
        last_severity string, last_failure_type string, uptime_seconds double""",
    "sensor_runs": """
        sequence_id bigint, step int, product_type string, anomaly_mode string, air_temp double,
        proc_temp double, rpm int, torque double, vibration double, tool_wear int""",
    "machine_samples": """
        sample_id bigint, air_temp double, proc_temp double, rpm int, torque double, tool_wear int,
        machine_failure int, failure_type string""",
}
