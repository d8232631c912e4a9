WITH records AS MATERIALIZED (
    SELECT DISTINCT partition_no, msg_offset, broker_ts FROM topic_messages WHERE topic = 'hvac_telemetry'),
ticks AS (SELECT DISTINCT to_timestamp((epoch_us(broker_ts) + 3599999999) // 3600000000 * 3600) AS tick FROM records),
seen AS (
    SELECT *, row_number() OVER (PARTITION BY tick ORDER BY ts DESC, partition_no DESC, msg_offset DESC)::INT AS place
    FROM {{telemetry_consumer}} JOIN records USING (partition_no, msg_offset)
    JOIN ticks ON broker_ts <= tick AND ts >= tick - INTERVAL 3 HOUR
    WHERE ml_score >= 0.4)
SELECT tick, device_id, count(*) FILTER (ts > tick - INTERVAL 1 HOUR) AS alerts_last_hour,
       count(*) FILTER (place <= 100) AS listed, min(place) FILTER (place <= 100) AS first_place,
       arg_min(ts, place) AS ts, arg_min(ml_score, place) AS ml_score,
       arg_min(failure_type, place) AS failure_type, arg_min(severity, place) AS severity
FROM seen
GROUP BY tick, device_id
