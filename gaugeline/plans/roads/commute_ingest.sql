SELECT response_id, nazwa, kierunek,
       round_even(taken / 6e8, 0) / 100 AS czas_min,
       round_even(free / 6e8, 0) / 100 AS czas_free_min,
       round_even((taken - free) / 6e8, 0) / 100 AS opoznienie_min,
       round_even(metres / 1e10, 0) / 100 AS dystans_km,
       polled_at
FROM (SELECT *, numbers[1].units AS taken, numbers[3].units AS metres,
             CASE WHEN numbers[2].kind IS NULL THEN taken ELSE numbers[2].units END AS free
      FROM {{response_numbers}})
WHERE api = 'commute' AND http_status < 400 AND taken + free + metres IS NOT NULL
