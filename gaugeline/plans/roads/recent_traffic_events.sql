SELECT (row_number() OVER (ORDER BY created_at DESC, id DESC))::INT AS place,
       id, created_at, point_name, speed_kmh, free_speed_kmh, round(share * 100)::INT AS congestion_pct
FROM {{traffic_fields}}
QUALIFY place <= 20
