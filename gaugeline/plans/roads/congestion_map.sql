SELECT point_name, lat, lon, count(*) AS samples, TRY_CAST(round(sum(level) / (count(level) * 1e7)) AS INT) AS congestion_pct,
       CASE WHEN congestion_pct >= 50 THEN 'red' WHEN congestion_pct >= 25 THEN 'yellow'
            WHEN congestion_pct < 25 THEN 'green' END AS band
FROM {{traffic_fields}}
WHERE created_at > TIMESTAMPTZ '2025-04-03 11:50:00+00' AND created_at <= TIMESTAMPTZ '2025-04-03 12:00:00+00'
GROUP BY point_name, lat, lon
