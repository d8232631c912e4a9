WITH speeds AS (
    SELECT *, list_transform(numbers, lambda n: CASE WHEN n.kind IS NULL THEN 0 ELSE n.units / 1e9 END) AS shown,
           greatest(coalesce(numbers[2].units, 0), 1000000000) AS free,
           free - coalesce(numbers[1].units, 1000000000) AS lost
    FROM {{response_numbers}}
    WHERE api = 'flow' AND body_kind = 'OBJECT' AND coalesce(segment_kind, 'OBJECT') = 'OBJECT')
SELECT response_id, nazwa, lat, lon, shown[1] AS predkosc_kmh, shown[2] AS predkosc_free, shown[3] AS zatrzymania,
       round_even(100 * lost / free, 0) / 100 AS poziom_korkow, polled_at
FROM speeds
WHERE shown[1] IS NOT NULL AND shown[2] IS NOT NULL
