SELECT device_id, last_failure_type AS failure, last_severity AS severity,
       round(fail_probability::VARCHAR::DECIMAL(36, 20), 2)::DOUBLE AS fail_prob, is_pre_failure,
       round(s.uptime_seconds / 6) / 10 AS uptime_min,
       round((epoch_us(TIMESTAMPTZ '2025-04-03 12:00:00+00') - epoch_us(last_seen)) / 1e6)::BIGINT AS seconds_ago,
       row_number() OVER (ORDER BY fail_prob DESC NULLS LAST, device_id) AS place
FROM hvac_device_status s LEFT JOIN {{newest_readings}} USING (device_id)
WHERE last_seen > TIMESTAMPTZ '2025-04-03 11:50:00+00'
