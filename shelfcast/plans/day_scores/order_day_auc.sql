-- uses: judged_days
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(positive::INT) OVER (PARTITION BY model_name ORDER BY score DESC) AS hit_rate
    FROM judged_days
    WINDOW rising AS (PARTITION BY model_name ORDER BY score)
)
SELECT model_name, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
       (avg(mid_rank) FILTER (positive) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc,
       avg(hit_rate) FILTER (positive) AS pr_auc
FROM ranked
GROUP BY model_name
