WITH trips AS MATERIALIZED (
    SELECT *, clock::DATE AS local_date, hour(clock)::INT AS local_hour FROM {{trip_fields}}
    WHERE direction IN ('dojazd', 'powrot') AND minutes IS NOT NULL),
usual AS (
    SELECT t.id, avg(e.minutes) AS usual_minutes
    FROM trips t JOIN trips e USING (commute_id, direction, local_hour)
    WHERE t.local_date - e.local_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL),
compared AS (
    SELECT *, round(avg(minutes) OVER (PARTITION BY commute_id, direction, local_date, local_hour), 10) AS hour_mean
    FROM trips LEFT JOIN usual USING (id))
SELECT commute_id, local_date, direction, count(*) AS samples, avg(delay) AS avg_delay,
       first(local_hour ORDER BY hour_mean DESC, local_hour) AS rush_hour, max(minutes)::DOUBLE AS worst_minutes,
       first(created_at ORDER BY minutes DESC, created_at) AS worst_at,
       avg(minutes - usual_minutes) AS minutes_over_usual
FROM compared
GROUP BY ALL
