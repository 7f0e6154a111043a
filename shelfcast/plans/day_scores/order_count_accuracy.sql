-- uses: judged_scores, top_k_order_days
SELECT model_name, count(*) AS case_count, avg(abs(expected_orders - len(true_days))) AS mae,
       sqrt(avg((expected_orders - len(true_days)) ** 2)) AS rmse,
       avg((order_count = len(true_days))::INT) AS exact_accuracy,
       avg((abs(order_count - len(true_days)) <= 1)::INT) AS within_one_accuracy
FROM judged_scores JOIN top_k_order_days USING (customer_id, as_of_date, model_name)
GROUP BY ALL
