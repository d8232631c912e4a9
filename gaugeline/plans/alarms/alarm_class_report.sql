WITH counts AS (
    SELECT class_name, count(*) FILTER (positive = member) AS support,
           count(*) FILTER ((probability >= 0.5) = member) AS chosen,
           count(*) FILTER (positive = member AND (probability >= 0.5) = member) AS hits
    FROM (VALUES ('Normal', false), ('Pre-failure', true)) AS names(class_name, member)
    LEFT JOIN {{judged_readings}} ON true
    GROUP BY class_name),
classes AS (
    SELECT class_name, coalesce(hits / nullif(chosen, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, support,
           coalesce(support / nullif(sum(support) OVER (), 0), 0) AS share
    FROM counts)
SELECT class_name, p AS precision_score, r AS recall_score, f AS f1_score, support FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', sum(p * share), sum(r * share), sum(f * share), sum(support)::BIGINT FROM classes
