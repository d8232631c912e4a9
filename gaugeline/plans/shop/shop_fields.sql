-- Shop events with their payload fields; `micros` is created_at in epoch microseconds.
SELECT id, topic, created_at, epoch_us(created_at) AS micros,
       doc ->> '$.user_id' AS user_id,
       doc ->> '$.action' AS action,
       doc ->> '$.timestamp' AS clock,
       TRY_CAST(regexp_extract(doc ->> '$.amount', '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(24, 9)) AS amount,
       TRY_CAST(regexp_extract(doc ->> '$.price_factor', '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS price_factor,
       TRY_CAST(regexp_extract(doc ->> '$.gps.lat', '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS lat,
       TRY_CAST(regexp_extract(doc ->> '$.gps.lon', '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS lon
FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM shop_events)
