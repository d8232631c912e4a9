SELECT id, decided_at, decision AS annotation, [decision] AS tags
FROM agent_actions
WHERE agent_id = 'agent_sql' AND decision IN ('PRICE_UP', 'PROMO')
  AND decided_at BETWEEN TIMESTAMPTZ '2025-04-01 12:00:00+00' AND TIMESTAMPTZ '2025-04-03 12:00:00+00'
