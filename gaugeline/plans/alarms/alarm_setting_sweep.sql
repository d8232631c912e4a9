WITH settings AS (
    FROM (SELECT unnest([0.3, 0.35, 0.4, 0.5, 0.6, 0.7])::DOUBLE AS threshold), (SELECT unnest([1, 2, 3]) AS min_run)),
recent AS (
    SELECT id, [fail_probability, lag(fail_probability) OVER device, lag(fail_probability, 2) OVER device] AS scores
    FROM hvac_metrics
    WINDOW device AS (PARTITION BY device_id ORDER BY ts, id)),
replayed AS (
    SELECT threshold, min_run, positive,
           len(list_filter(scores[1:min_run], lambda score: score >= threshold)) = min_run AS alarms
    FROM settings LEFT JOIN ({{judged_readings}} JOIN recent USING (id)) ON true)
SELECT threshold, min_run,
       count(*) FILTER (positive AND alarms) AS tp, count(*) FILTER (NOT positive AND alarms) AS fp,
       count(*) FILTER (positive AND NOT alarms) AS fn, count(*) FILTER (NOT positive AND NOT alarms) AS tn
FROM replayed
GROUP BY ALL
