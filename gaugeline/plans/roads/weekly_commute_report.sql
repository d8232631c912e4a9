WITH hours AS (
    SELECT commute_id, local_date, direction, local_hour, avg(minutes) AS minutes,
           sum(delay_units) / (count(delay) * 1e9) AS delay
    FROM {{working_day_trips}}
    GROUP BY ALL),
best AS (
    FROM hours
    WHERE delay IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY commute_id, local_date, direction ORDER BY delay, local_hour) = 1)
SELECT commute_id, local_date, date_trunc('week', local_date)::DATE + 4 AS report_date,
       o.local_hour AS out_hour, o.minutes AS out_minutes, o.delay AS out_delay,
       b.local_hour AS back_hour, b.minutes AS back_minutes, b.delay AS back_delay
FROM (SELECT DISTINCT commute_id, local_date FROM hours)
LEFT JOIN (FROM best WHERE direction = 'dojazd') o USING (commute_id, local_date)
LEFT JOIN (FROM best WHERE direction = 'powrot') b USING (commute_id, local_date)
