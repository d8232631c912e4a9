WITH events AS MATERIALIZED {{shop_fields}}
SELECT c.id AS click_id, c.user_id, c.created_at AS clicked_at, count(p.id) AS matches, count(p.id) > 0 AS converted
FROM (FROM events WHERE topic = 'click_events') c
LEFT JOIN (FROM events WHERE topic = 'purchase_events') p
       ON p.user_id = c.user_id AND p.micros >= c.micros - 1800000000 AND p.micros <= c.micros + 1800000000
GROUP BY ALL
