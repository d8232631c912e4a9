WITH traffic_events AS (
    SELECT response_id AS id, polled_at AS created_at,
           json_object('nazwa', nazwa, 'poziom_korkow', poziom_korkow) AS payload
    FROM {{traffic_flow_ingest}})
FROM {{congestion_stream}}
