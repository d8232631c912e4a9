WITH runs AS (
    SELECT TIMESTAMPTZ '2025-03-28 02:00:00+00' + to_hours(24 * night) AS run_at,
           DATE '2025-03-29' + night::INT AS report_date
    FROM range(7) AS nights(night))
SELECT report_date, commute_id, direction, local_hour,
       avg(minutes) AS avg_minutes, avg(delay) AS avg_delay, count(*) AS samples
FROM runs
JOIN {{working_day_trips}}
  ON day_of_week = isodow(report_date) AND created_at BETWEEN run_at - INTERVAL 1344 HOUR AND run_at
GROUP BY ALL
