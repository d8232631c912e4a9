WITH rules(field_name, wanted, presence, low, high) AS (VALUES
    ('device_id', 'string', 'required', 1, 50), ('failure_type', 'string', 'required', 0, 50),
    ('severity', 'string', 'required', NULL, NULL), ('ts', 'string', 'required', NULL, NULL),
    ('lat', 'number', 'required', -90, 90), ('lng', 'number', 'required', -180, 180),
    ('air_temp', 'number', 'required', 290, 310), ('proc_temp', 'number', 'required', 300, 320),
    ('rpm', 'whole', 'required', 1000, 3000), ('torque', 'number', 'required', 0, 100),
    ('vibration', 'number', 'required', 0, 2), ('ml_score', 'number', 'required', 0, 1),
    ('event_type', 'string', 'defaulted', NULL, NULL), ('session_id', 'string', 'optional', NULL, NULL),
    ('resolved_failure', 'string', 'optional', NULL, NULL), ('uptime_seconds', 'number', 'optional', NULL, NULL),
    ('delta_temp', 'number', 'optional', NULL, NULL), ('power_w', 'number', 'optional', NULL, NULL)),
fields AS (
    SELECT *, coalesce(json_type(event, '$.' || field_name), 'ABSENT') AS kind, event ->> ('$.' || field_name) AS content,
           CASE WHEN kind <> 'VARCHAR' OR regexp_full_match(content, '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(content AS DOUBLE) END AS amount
    FROM {{posted_events}}, rules)
SELECT post_id, event_index, field_name,
       CASE WHEN kind IN ('ABSENT', 'NULL') AND presence = 'required' THEN 'missing'
            WHEN kind = 'ABSENT' OR kind = 'NULL' AND presence = 'optional' THEN NULL
            WHEN wanted = 'string' AND kind <> 'VARCHAR' OR wanted <> 'string' AND amount IS NULL THEN 'type'
            WHEN wanted = 'whole' AND amount <> floor(amount) THEN 'type'
            WHEN CASE wanted WHEN 'string' THEN length(content) ELSE amount END NOT BETWEEN low AND high THEN 'range'
            WHEN field_name = 'severity' AND content NOT IN ('OK', 'WARNING', 'CRITICAL') THEN 'range' END AS reason
FROM fields
WHERE reason IS NOT NULL
UNION ALL
SELECT post_id, -1, 'body', 'shape' FROM {{post_shapes}} WHERE NOT well_shaped
