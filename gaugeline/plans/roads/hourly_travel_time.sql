SELECT commute_id, direction, local_hour, avg(minutes) AS avg_minutes
FROM {{working_day_trips}}
GROUP BY ALL
