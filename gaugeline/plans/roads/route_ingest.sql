SELECT response_id, nazwa,
       round_even(numbers[1].units / 6e9, 0) / 10 AS czas_min,
       round_even(numbers[2].units / 1e11, 0) / 10 AS dystans_km,
       polled_at
FROM {{response_numbers}}
WHERE api = 'route' AND czas_min IS NOT NULL AND dystans_km IS NOT NULL
