SELECT actual, predicted, count(id) AS n_rows
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
LEFT JOIN {{judged_readings}} ON positive::INT = actual AND alarmed::INT = predicted
GROUP BY ALL
