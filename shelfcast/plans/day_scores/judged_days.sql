-- uses: judged_scores
SELECT model_name, customer_id, as_of_date, day_scores[i] AS score, list_contains(true_days, i) AS positive
FROM judged_scores, range(1, 15) r(i)
