-- Posts with their list of events; `well_shaped` if the body is what the endpoint takes.
SELECT *, coalesce(len(list_filter(events, lambda event: json_type(event) = 'OBJECT')) = len(events), false) AS well_shaped
FROM (SELECT post_id, received_at,
             CASE WHEN endpoint = '/event' THEN [doc]
                  WHEN endpoint = '/events/batch' AND json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END AS events
      FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM telemetry_posts))
