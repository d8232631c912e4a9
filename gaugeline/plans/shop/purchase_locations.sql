SELECT (row_number() OVER (ORDER BY created_at DESC, id DESC))::INT AS place,
       id, created_at, lat, lon, amount::DOUBLE AS amount
FROM {{shop_fields}}
WHERE topic = 'purchase_events'
  AND created_at >= TIMESTAMPTZ '2025-04-01 12:00:00+00' AND created_at < TIMESTAMPTZ '2025-04-03 12:00:00+00'
QUALIFY place <= 500
