WITH breaches AS (
    SELECT commute_id, first(id ORDER BY created_at, id) AS first_id, min(created_at) AS pending_at,
           last(successor ORDER BY created_at, id) AS ending, count(*) AS samples, max(minutes)::DOUBLE AS peak_minutes
    FROM {{trip_runs}}
    WHERE above
    GROUP BY commute_id, run)
SELECT commute_id, first_id, pending_at,
       CASE WHEN pending_at + INTERVAL 60 SECOND <= coalesce(ending.created_at, TIMESTAMPTZ '2025-04-03 12:00:00+00')
            THEN pending_at + INTERVAL 60 SECOND END AS fired_at,
       ending.created_at AS ended_at,
       CASE WHEN ending.minutes IS NOT NULL THEN 'Normal' WHEN ended_at IS NOT NULL THEN 'NoData' END AS end_state,
       samples, peak_minutes
FROM breaches
