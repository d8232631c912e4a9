-- Trips in a known direction from Monday to Friday, local time.
SELECT *, clock::DATE AS local_date, isodow(clock)::INT AS day_of_week, hour(clock)::INT AS local_hour,
       (minutes * 1000000000)::HUGEINT AS minute_units, (delay * 1000000000)::HUGEINT AS delay_units
FROM {{trip_fields}}
WHERE isodow(clock) <= 5 AND direction IN ('dojazd', 'powrot')
