SELECT id, topic, created_at, user_id, action, amount::DOUBLE AS amount, price_factor, lat, lon,
       TRY_CAST(regexp_extract(clock, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?$') AS TIMESTAMP) AS produced_at
FROM {{shop_fields}}
