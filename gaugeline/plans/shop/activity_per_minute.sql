SELECT date_trunc('minute', created_at) AS minute_start,
       CASE topic WHEN 'click_events' THEN 'Clicks' ELSE 'Logins' END AS series,
       count(*) AS event_count
FROM shop_events
WHERE topic IN ('click_events', 'login_events')
  AND created_at >= TIMESTAMPTZ '2025-04-01 12:00:00+00' AND created_at < TIMESTAMPTZ '2025-04-03 12:00:00+00'
GROUP BY ALL
