-- Commute events with their payload fields and their local time.
SELECT id, commute_id, created_at, timezone('Europe/Warsaw', created_at) AS clock, doc ->> '$.kierunek' AS direction,
       TRY_CAST(regexp_extract(doc ->> '$.czas_min', '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(24, 9)) AS minutes,
       TRY_CAST(regexp_extract(doc ->> '$.opoznienie_min', '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(24, 9)) AS delay
FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM commute_events)
