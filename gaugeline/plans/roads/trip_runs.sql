-- Trips with the number of their unbroken run above or not above 25 minutes, and the trip that follows.
SELECT *, coalesce(minutes > 25, false) AS above,
       row_number() OVER trips - row_number() OVER (PARTITION BY commute_id, above ORDER BY created_at, id) AS run,
       lead({'created_at': created_at, 'minutes': minutes}) OVER trips AS successor
FROM {{trip_fields}}
WINDOW trips AS (PARTITION BY commute_id ORDER BY created_at, id)
