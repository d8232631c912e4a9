SELECT split_part(next_failure, ',', 1) AS failure_mode,
       count(*) FILTER (probability >= 0.5) AS tp, count(*) FILTER (probability < 0.5) AS fn,
       tp / (tp + fn) AS recall_score
FROM {{judged_readings}}
WHERE failure_mode IN ('HDF', 'PWF', 'CLOG', 'BEARING')
GROUP BY failure_mode
