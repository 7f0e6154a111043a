-- uses: complete_scores, customer_days, order_calendar
SELECT s.*, [i FOR i IN range(1, 15) IF list_contains(dates, as_of_date + i::INT)] AS true_days
FROM complete_scores s
LEFT JOIN (SELECT customer_id, list(order_date) AS dates FROM customer_days GROUP BY ALL) USING (customer_id)
WHERE as_of_date <= (SELECT today - 14 FROM order_calendar)
