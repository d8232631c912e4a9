SELECT count(*) AS n_rows, avg(seconds) AS mean_seconds, stddev_samp(seconds) AS std_seconds, min(seconds) AS min_seconds,
       quantile_cont(seconds, 0.25) AS p25, quantile_cont(seconds, 0.5) AS p50, quantile_cont(seconds, 0.75) AS p75,
       max(seconds) AS max_seconds
FROM (SELECT rul_seconds::DOUBLE AS seconds FROM {{rul_training_set}})
