SELECT msg_id, device_id, streak, (streak >= 3)::INT AS alarm
FROM (SELECT *, n - coalesce(max(n) FILTER (is_service OR ml_score IS NULL OR ml_score < 0.5)
                                 OVER (PARTITION BY device_id ORDER BY n), 0) AS streak
      FROM {{ordered_messages}})
WHERE NOT is_service
