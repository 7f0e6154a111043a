-- uses: stream_purchase_days
SELECT first_date + unnest(range(last_date - 2 - first_date + 1))::INT AS as_of_date
FROM (SELECT min(order_date) AS first_date, max(order_date) AS last_date FROM stream_purchase_days)
