-- uses: judged_days
WITH counts AS (
    SELECT model_name, pct::INT AS threshold_percent,
           count(*) FILTER (score >= pct / 100 AND positive) AS true_positives,
           count(*) FILTER (score >= pct / 100 AND NOT positive) AS false_positives,
           count(*) FILTER (score < pct / 100 AND positive) AS false_negatives,
           2 * true_positives / greatest(2 * true_positives + false_positives + false_negatives, 1) AS f1
    FROM judged_days, range(5, 96) r(pct)
    GROUP BY model_name, pct
)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY round(f1, 9) DESC, threshold_percent) = 1 AS is_best
FROM counts
