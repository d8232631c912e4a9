WITH hours AS (
    SELECT commute_id, local_date, direction, local_hour,
           round_even(sum(minute_units) / (count(minutes) * 1e8), 0)::BIGINT / 10 AS shown_minutes,
           round_even(sum(delay_units) / (count(delay) * 1e8), 0)::BIGINT / 10 AS shown_delay
    FROM {{working_day_trips}}
    GROUP BY ALL
    HAVING count(minutes) > 0 AND count(delay) > 0)
SELECT commute_id, local_date, direction,
       string_agg(printf('%02d:00 — %.1f min, opóźnienie: %.1f min', local_hour, shown_minutes, shown_delay),
                  chr(10) ORDER BY local_hour) AS digest,
       count(*)::INT AS line_count
FROM hours
GROUP BY ALL
