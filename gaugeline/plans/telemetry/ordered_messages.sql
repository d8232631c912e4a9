-- Distinct messages with their number `n` within the device and the services up to them.
SELECT *, row_number() OVER arrival AS n, count(*) FILTER (is_service) OVER arrival AS episode_no
FROM (SELECT DISTINCT *, event_type IS NOT DISTINCT FROM 'service' AS is_service FROM hvac_telemetry)
WINDOW arrival AS (PARTITION BY device_id ORDER BY server_ts, msg_id)
