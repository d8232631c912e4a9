SELECT date_trunc('minute', created_at) AS minute_start, sum(amount)::DOUBLE AS revenue
FROM {{shop_fields}}
WHERE topic = 'purchase_events'
  AND created_at >= TIMESTAMPTZ '2025-04-01 12:00:00+00' AND created_at < TIMESTAMPTZ '2025-04-03 12:00:00+00'
GROUP BY ALL
