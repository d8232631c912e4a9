WITH hours AS (
    SELECT commute_id, day_of_week, direction, local_hour,
           sum(minute_units) / (count(minutes) * 1e9) AS mean_minutes,
           sum(delay_units) / (count(delay) * 1e9) AS mean_delay
    FROM {{working_day_trips}}
    WHERE created_at BETWEEN TIMESTAMPTZ '2025-02-06 12:00:00+00' AND TIMESTAMPTZ '2025-04-03 12:00:00+00'
    GROUP BY ALL
    HAVING count(minutes) > 0 AND count(delay) > 0),
candidates AS (
    SELECT commute_id, day_of_week, mean_delay AS out_delay, leave_home::INT AS leave_home, work_minutes,
           leave_home + mean_minutes AS arrive_work, arrive_work + work_minutes AS leave_work
    FROM hours, range(390, 511, 5) AS d(leave_home), unnest([480, 485, 490, 495]) AS w(work_minutes)
    WHERE direction = 'dojazd' AND local_hour = leave_home // 60)
SELECT commute_id, day_of_week, leave_home, arrive_work, work_minutes, leave_work,
       leave_work + mean_minutes AS arrive_home
FROM candidates JOIN hours USING (commute_id, day_of_week)
WHERE direction = 'powrot' AND local_hour = floor(leave_work / 60)
  AND arrive_work >= 420 AND leave_work BETWEEN 870 AND 1110
QUALIFY row_number() OVER (
    PARTITION BY commute_id, day_of_week ORDER BY out_delay, mean_delay, leave_home, work_minutes) = 1
