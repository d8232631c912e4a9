-- The numbers that each road service answers with. A key's `kind` is null if it is absent; its `units` are billionths.
SELECT * EXCLUDE (doc, paths), json_type(doc) AS body_kind, json_type(doc, '$.flowSegmentData') AS segment_kind,
       list_transform(paths, lambda path: {
           'kind': json_type(doc, path),
           'units': CASE WHEN json_type(doc, path) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                         THEN ((doc ->> path)::DECIMAL(24, 9) * 1000000000)::HUGEINT END}) AS numbers
FROM (SELECT *, TRY_CAST(body AS JSON) AS doc,
             CASE api
                 WHEN 'flow' THEN ['$.flowSegmentData.currentSpeed', '$.flowSegmentData.freeFlowSpeed',
                                   '$.flowSegmentData.currentTravelTime']
                 WHEN 'route' THEN ['$.routes[0].duration', '$.routes[0].distance']
                 ELSE ['$.routes[0].summary.travelTimeInSeconds', '$.routes[0].summary.noTrafficTravelTimeInSeconds',
                       '$.routes[0].summary.lengthInMeters']
             END AS paths
      FROM road_responses)
