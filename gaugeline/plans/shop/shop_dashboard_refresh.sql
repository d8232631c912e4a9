SELECT tick,
       count(*) FILTER (topic = 'purchase_events') AS orders,
       (sum(amount) FILTER (topic = 'purchase_events'))::DOUBLE AS revenue,
       avg(amount) FILTER (topic = 'purchase_events') AS avg_order_value,
       count(DISTINCT user_id) FILTER (topic = 'click_events' AND created_at > tick - INTERVAL 5 MINUTE) AS active_users
FROM {{refresh_ticks}}
LEFT JOIN {{shop_fields}} ON created_at > tick - INTERVAL 1 HOUR AND created_at <= tick
GROUP BY tick
