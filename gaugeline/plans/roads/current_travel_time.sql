SELECT commute_id, direction, id, created_at, minutes::DOUBLE AS travel_minutes,
       CASE WHEN minutes >= 35 THEN 'red' WHEN minutes >= 25 THEN 'yellow' WHEN minutes < 25 THEN 'green' END AS band
FROM {{trip_fields}}
WHERE direction IN ('dojazd', 'powrot')
QUALIFY row_number() OVER (PARTITION BY commute_id, direction ORDER BY created_at DESC, id DESC) = 1
