WITH both_kinds AS MATERIALIZED (
    SELECT * EXCLUDE (doc), CASE WHEN json_type(doc, '$.nazwa') = 'VARCHAR' THEN doc ->> '$.nazwa' END AS route,
           TRY_CAST(regexp_extract(doc ->> '$.czas_min', '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS travel_minutes
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc
          FROM (SELECT *, false AS is_new FROM commute_events
                UNION ALL BY NAME SELECT *, true AS is_new FROM {{land_topic_events}} WHERE topic = 'commute_events'))),
routes AS (SELECT route, min(commute_id) AS routed_to FROM both_kinds GROUP BY route),
runs AS (
    SELECT *, coalesce(commute_id, routed_to) AS commute, coalesce(travel_minutes > 25, false) AS above,
           row_number() OVER trips AS n, count(*) FILTER (NOT above) OVER trips AS run
    FROM both_kinds LEFT JOIN routes USING (route)
    WINDOW trips AS (PARTITION BY commute ORDER BY is_new, created_at, id, partition_no, msg_offset))
SELECT partition_no, msg_offset, created_at, route, commute AS commute_id, travel_minutes,
       CASE WHEN commute IS NULL THEN NULL WHEN travel_minutes IS NULL THEN 'NoData' WHEN NOT above THEN 'Normal'
            WHEN created_at >= breach_since + INTERVAL 60 SECOND THEN 'Firing' ELSE 'Pending' END AS alert_state,
       breach_since
FROM (SELECT *, CASE WHEN above AND commute IS NOT NULL
                     THEN arg_min(created_at, n) OVER (PARTITION BY commute, above, run) END AS breach_since
      FROM runs)
WHERE is_new
