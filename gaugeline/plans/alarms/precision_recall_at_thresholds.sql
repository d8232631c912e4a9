SELECT threshold,
       count(*) FILTER (positive AND probability >= threshold) AS tp,
       count(*) FILTER (NOT positive AND probability >= threshold) AS fp,
       count(*) FILTER (positive AND probability < threshold) AS fn,
       tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score
FROM (SELECT unnest([0.3, 0.35, 0.4, 0.5, 0.6, 0.7])::DOUBLE AS threshold) LEFT JOIN {{judged_readings}} ON true
GROUP BY threshold
