WITH events AS MATERIALIZED {{shop_fields}},
counted AS (
    SELECT tick, count(DISTINCT c.id) AS clicks, count(DISTINCT p.id) AS matched_purchases
    FROM {{refresh_ticks}}
    LEFT JOIN (FROM events WHERE topic = 'click_events') c
           ON c.created_at > tick - INTERVAL 1 HOUR AND c.created_at <= tick
    LEFT JOIN (FROM events WHERE topic = 'purchase_events') p
           ON p.user_id = c.user_id AND p.created_at <= tick
          AND p.micros >= c.micros - 1800000000 AND p.micros <= c.micros + 1800000000
    GROUP BY tick)
SELECT *, ((20000 * matched_purchases + clicks) // nullif(2 * clicks, 0)) / 100 AS conversion_pct
FROM counted
