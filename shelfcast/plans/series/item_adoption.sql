-- uses: purchase_days
SELECT item_name, order_date, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT warehouse_id) AS active_warehouses
FROM purchase_days
GROUP BY ALL
