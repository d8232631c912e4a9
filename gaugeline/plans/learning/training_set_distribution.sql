WITH kept AS MATERIALIZED {{failure_training_set}}
SELECT dimension, category, count(*) AS n_rows, count(DISTINCT sequence_id) AS n_sequences
FROM (SELECT 'label' AS dimension, label::VARCHAR AS category, sequence_id FROM kept
      UNION ALL SELECT 'anomaly_mode', anomaly_mode, sequence_id FROM kept
      UNION ALL SELECT 'failure_type', failure_type, sequence_id FROM kept WHERE has_failure = 1)
GROUP BY ALL
