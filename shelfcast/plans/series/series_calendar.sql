-- uses: purchase_days
WITH dates AS (
    SELECT first_date + unnest(range(last_date - first_date + 1))::INT AS order_date
    FROM (SELECT min(order_date) AS first_date, max(order_date) AS last_date FROM purchase_days)
)
SELECT warehouse_id, item_name, order_date, coalesce(sum(quantity), 0) AS quantity
FROM (FROM (SELECT DISTINCT warehouse_id, item_name FROM purchase_days), dates)
LEFT JOIN purchase_days USING (warehouse_id, item_name, order_date)
GROUP BY ALL
