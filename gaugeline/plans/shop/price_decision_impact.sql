SELECT agent_id, decision, count(DISTINCT action_id) AS actions,
       count(*) FILTER (topic = 'click_events') AS clicks,
       count(*) FILTER (topic = 'purchase_events') AS purchases,
       coalesce(sum(amount) FILTER (topic = 'purchase_events'), 0)::DOUBLE AS revenue,
       coalesce(100 * purchases / nullif(clicks, 0), 0) AS conversion_rate
FROM {{events_with_action}}
WHERE topic IN ('click_events', 'purchase_events') AND action_id IS NOT NULL
GROUP BY agent_id, decision
