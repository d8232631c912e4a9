SELECT make_timestamptz(((micros + 299999999) // 300000000 + later) * 300000000) AS window_end,
       count(*) FILTER (topic = 'click_events') AS clicks,
       count(*) FILTER (topic = 'purchase_events') AS purchases,
       coalesce(sum(amount) FILTER (topic = 'purchase_events'), 0)::DOUBLE AS revenue,
       coalesce(100 * purchases / nullif(clicks, 0), 0) AS conversion_rate
FROM (SELECT *, unnest([0, 1, 2]) AS later FROM {{shop_fields}})
WHERE topic IN ('click_events', 'purchase_events')
GROUP BY window_end
