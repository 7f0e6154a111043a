-- uses: merge_order_exports, merged_purchase_days
SELECT customer_id, item_name, as_of_date,
    CAST(count(*) AS INTEGER) AS purchase_day_count_of_this_item,
    min(age) AS days_since_last_order_of_this_item,
    max(age) AS days_since_first_order_of_this_item,
    arg_min(quantity, age) AS last_quantity_of_this_item,
    avg(quantity) AS mean_quantity_of_this_item_till_now,
    sum(quantity) AS total_quantity_of_this_item_till_now,
    greatest(max(quantity), 0) AS max_quantity_of_this_item,
    sum(if(age <= 7, quantity, 0)) AS item_quantity_last7d,
    sum(if(age <= 14, quantity, 0)) AS item_quantity_last14d,
    sum(if(age <= 30, quantity, 0)) AS item_quantity_last30d,
    (max(age) - min(age)) / nullif(count(*) - 1, 0) AS avg_days_between_item_orders,
    min(age) / avg_days_between_item_orders AS stop_ratio,
    CAST(min(later_visits) AS INTEGER) AS orders_since_last_purchase_of_item,
    first(warehouse_id ORDER BY times_used DESC, age) AS general_warehouse_of_this_item_till_now,
    arg_min(warehouse_id, age) AS last_warehouse_of_this_item
FROM (
    SELECT *, CAST(as_of_date - order_date AS INTEGER) AS age,
        count(*) OVER (PARTITION BY customer_id, item_name, warehouse_id) AS times_used,
        dense_rank() OVER (PARTITION BY customer_id ORDER BY order_date DESC) - 1 AS later_visits
    FROM merged_purchase_days
    JOIN (SELECT max(order_date) AS as_of_date FROM merge_order_exports) ON order_date < as_of_date)
GROUP BY customer_id, item_name, as_of_date
