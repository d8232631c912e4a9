SELECT *, ((20 * clicks + purchases) // nullif(2 * purchases, 0)) / 10 AS click_purchase_ratio
FROM (SELECT tick,
             count(*) FILTER (topic = 'login_events') AS logins,
             count(*) FILTER (topic = 'click_events') AS clicks,
             count(*) FILTER (topic = 'purchase_events') AS purchases
      FROM {{refresh_ticks}}
      LEFT JOIN shop_events ON created_at > tick - INTERVAL 1 HOUR AND created_at <= tick
      GROUP BY tick)
