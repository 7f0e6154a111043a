-- uses: complete_scores
WITH ranked AS (
    SELECT customer_id, as_of_date, model_name, i,
           least(greatest(round_even(expected_orders, 0), 0), 14)::INT AS order_count,
           row_number() OVER (PARTITION BY customer_id, as_of_date, model_name
                              ORDER BY day_scores[i] DESC, i DESC) AS position
    FROM complete_scores, range(1, 15) r(i)
)
SELECT customer_id, as_of_date, model_name, order_count,
       list((position <= order_count)::INT ORDER BY i) AS predicted_days
FROM ranked
GROUP BY ALL
