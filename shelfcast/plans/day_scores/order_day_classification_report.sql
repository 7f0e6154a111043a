-- uses: judged_days
WITH classes AS (
    SELECT model_name, row_label, count(*) FILTER (positive = ordered) AS support,
           count(*) FILTER ((score >= 0.5) = ordered) AS predicted_days,
           count(*) FILTER (positive = ordered AND (score >= 0.5) = ordered) AS hits,
           hits / greatest(predicted_days, 1) AS "precision", hits / greatest(support, 1) AS recall,
           2 * hits / greatest(support + predicted_days, 1) AS f1,
           avg((positive = (score >= 0.5))::INT) AS accuracy
    FROM judged_days, (VALUES ('order', true), ('no_order', false)) c(row_label, ordered)
    GROUP BY model_name, row_label
)
SELECT * FROM classes
UNION ALL
SELECT model_name, mean, sum(support)::BIGINT, sum(predicted_days)::BIGINT, sum(hits)::BIGINT,
       sum("precision" * weight) / sum(weight), sum(recall * weight) / sum(weight),
       sum(f1 * weight) / sum(weight), max(accuracy)
FROM (SELECT *, unnest(['macro', 'weighted']) AS mean, unnest([1, support]) AS weight FROM classes)
GROUP BY model_name, mean
