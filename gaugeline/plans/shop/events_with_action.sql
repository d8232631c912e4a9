-- Each shop event with the action in force at its time.
SELECT e.id, e.topic, e.created_at, e.amount, a.id AS action_id, a.agent_id, a.decision, a.price_factor
FROM {{shop_fields}} e
ASOF LEFT JOIN (FROM agent_actions QUALIFY id = max(id) OVER (PARTITION BY decided_at)) a
  ON e.created_at >= a.decided_at
