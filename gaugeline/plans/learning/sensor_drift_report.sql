WITH readings AS MATERIALIZED (
    UNPIVOT (SELECT NULL::DATE AS reading_date, air_temp, proc_temp, rpm::DOUBLE AS rpm, torque, vibration
             FROM (SELECT DISTINCT * FROM sensor_runs)
             UNION ALL SELECT timezone('UTC', ts)::DATE, air_temp, proc_temp, rpm, torque, vibration FROM hvac_metrics)
    ON COLUMNS(* EXCLUDE reading_date) INTO NAME sensor VALUE reading),
rig AS (
    SELECT sensor, rig_mean, sorted[1] AS least, sorted[-1] AS greatest,
           [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT sensor, avg(reading) AS rig_mean, list(reading ORDER BY reading) AS sorted
          FROM readings WHERE reading_date IS NULL GROUP BY sensor)),
shares AS (
    SELECT reading_date, sensor, bin, rig_mean, count(*) AS readings, avg(reading) AS fleet_mean,
           avg((reading NOT BETWEEN least AND greatest)::INT) AS outside_share,
           greatest(avg((own_bin = bin)::INT), 0.0001) AS share
    FROM (SELECT *, len([cut FOR cut IN cuts IF cut < reading]) AS own_bin FROM readings JOIN rig USING (sensor)),
         range(10) AS bins(bin)
    GROUP BY ALL)
SELECT f.reading_date, sensor, any_value(f.readings) AS readings, any_value(f.fleet_mean) AS fleet_mean, f.rig_mean,
       any_value(f.outside_share) AS outside_share, sum((f.share - r.share) * ln(f.share / r.share)) AS drift_index
FROM shares f JOIN shares r USING (sensor, bin)
WHERE f.reading_date IS NOT NULL AND r.reading_date IS NULL
GROUP BY ALL
