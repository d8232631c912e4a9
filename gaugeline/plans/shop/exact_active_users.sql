-- The true numbers that the active-users stream estimates.
SELECT make_timestamptz((micros + 299999999) // 300000000 * 300000000) AS window_end,
       count(*) AS clicks, count(DISTINCT user_id) AS active_users
FROM {{shop_fields}}
WHERE topic = 'click_events'
GROUP BY window_end
