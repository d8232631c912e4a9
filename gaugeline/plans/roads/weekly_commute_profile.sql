SELECT commute_id, date_trunc('week', clock)::DATE AS week_start, day_of_week, direction, local_hour,
       avg(minutes) AS avg_minutes, avg(delay) AS avg_delay
FROM {{working_day_trips}}
GROUP BY ALL
