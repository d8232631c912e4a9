SELECT make_timestamptz(((epoch_us(created_at) + 119999999) // 120000000 + later) * 120000000) AS window_end,
       point_name, count(*) AS samples, TRY_CAST(round(sum(level) / (count(level) * 1e7)) AS INT) AS congestion_pct
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS later FROM {{traffic_fields}})
GROUP BY window_end, point_name
