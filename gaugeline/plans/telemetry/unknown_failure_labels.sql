SELECT failure_label, count(DISTINCT msg_id) AS messages, count(DISTINCT device_id) AS devices,
       min(server_ts) AS first_seen, max(server_ts) AS last_seen
FROM (SELECT *, unnest(string_split(failure_type, ',')) AS failure_label FROM hvac_telemetry)
WHERE failure_label NOT IN ('None', 'HDF', 'PWF', 'CLOG', 'BEARING', 'RESET')
GROUP BY failure_label
