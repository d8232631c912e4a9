SELECT id, commute_id, created_at, minutes::DOUBLE AS travel_minutes,
       CASE WHEN minutes IS NULL THEN 'NoData' WHEN NOT above THEN 'Normal'
            WHEN created_at >= breach_since + INTERVAL 60 SECOND THEN 'Firing' ELSE 'Pending' END AS alert_state,
       breach_since
FROM (SELECT *, CASE WHEN above THEN min(created_at) OVER (PARTITION BY commute_id, above, run) END AS breach_since
      FROM {{trip_runs}})
