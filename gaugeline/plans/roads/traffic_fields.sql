-- Road measurements with their payload fields; `level` is the congestion in billionths.
SELECT id, created_at, doc ->> '$.nazwa' AS point_name,
       TRY_CAST(regexp_extract(doc ->> '$.lat', '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS lat,
       TRY_CAST(regexp_extract(doc ->> '$.lon', '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS lon,
       TRY_CAST(regexp_extract(doc ->> '$.predkosc_kmh', '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS speed_kmh,
       TRY_CAST(regexp_extract(doc ->> '$.predkosc_free', '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS free_speed_kmh,
       TRY_CAST(regexp_extract(doc ->> '$.poziom_korkow', '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(24, 9)) AS share,
       (share * 1000000000)::HUGEINT AS level
FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM traffic_events)
