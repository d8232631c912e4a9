-- The events of well-shaped posts, valid or not.
SELECT post_id, received_at, (generate_subscripts(events, 1) - 1)::INT AS event_index, unnest(events) AS event
FROM {{post_shapes}}
WHERE well_shaped
