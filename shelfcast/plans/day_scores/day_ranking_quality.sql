-- uses: judged_days
WITH ranked AS (
    SELECT *, row_number() OVER w AS position, avg(positive::INT) OVER w AS hit_rate,
           sum(positive::INT) OVER (PARTITION BY model_name, customer_id, as_of_date) AS true_count
    FROM judged_days
    WINDOW w AS (PARTITION BY model_name, customer_id, as_of_date ORDER BY score DESC)
), weighted AS (
    SELECT *, avg(1 / log2(position + 1)) OVER (PARTITION BY model_name, customer_id, as_of_date, score) AS weight
    FROM ranked
    WHERE true_count > 0
), cases AS (
    SELECT model_name, customer_id, as_of_date, avg(hit_rate) FILTER (positive) AS average_precision,
           sum(weight) FILTER (positive) / sum(1 / log2(position + 1)) FILTER (position <= true_count) AS ndcg
    FROM weighted
    GROUP BY ALL
)
SELECT model_name, count(*) AS case_count, avg(average_precision) AS map_at_14, avg(ndcg) AS ndcg_at_14
FROM cases
GROUP BY ALL
