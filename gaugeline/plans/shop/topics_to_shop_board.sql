WITH shop_events AS MATERIALIZED (
    SELECT row_number() OVER () AS id, topic, payload, created_at
    FROM {{land_topic_events}}
    WHERE topic IN ('login_events', 'click_events', 'purchase_events'))
FROM {{shop_dashboard_refresh}}
