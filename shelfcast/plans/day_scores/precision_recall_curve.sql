-- uses: judged_days
SELECT DISTINCT model_name, score AS threshold, count(*) OVER w AS flagged_days,
       count(*) FILTER (positive) OVER w AS true_positives, true_positives / flagged_days AS "precision",
       true_positives / nullif(count(*) FILTER (positive) OVER (PARTITION BY model_name), 0) AS recall
FROM judged_days
WINDOW w AS (PARTITION BY model_name ORDER BY score DESC)
