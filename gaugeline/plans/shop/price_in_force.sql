SELECT id, created_at, action_id, coalesce(price_factor, 1) AS factor_in_force, amount::DOUBLE AS amount
FROM {{events_with_action}}
WHERE topic = 'purchase_events'
