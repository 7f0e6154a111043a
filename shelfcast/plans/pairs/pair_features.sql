-- uses: purchase_days, calendar_dates
WITH past AS (
    SELECT p.*, as_of_date, (as_of_date - order_date)::INT AS age
    FROM purchase_days p JOIN calendar_dates ON order_date < as_of_date
), usual AS (
    SELECT customer_id, item_name, as_of_date, first(warehouse_id ORDER BY days DESC, age) AS usual
    FROM (SELECT customer_id, item_name, as_of_date, warehouse_id, count(*) AS days, min(age) AS age
          FROM past GROUP BY ALL)
    GROUP BY ALL
), visits AS (
    SELECT customer_id, list(DISTINCT order_date) AS dates FROM purchase_days GROUP BY ALL
), totals AS (
    SELECT customer_id, item_name, as_of_date, count(*)::INT AS days, min(age) AS since_last,
           max(age) AS since_first, arg_min(quantity, age) AS last_quantity, sum(quantity) AS total,
           max(quantity) AS largest, arg_min(warehouse_id, age) AS last_warehouse,
           sum(if(age <= 7, quantity, 0)) AS item_quantity_last7d,
           sum(if(age <= 14, quantity, 0)) AS item_quantity_last14d,
           sum(if(age <= 30, quantity, 0)) AS item_quantity_last30d,
           (max(age) - min(age)) / nullif(count(*) - 1, 0) AS gap
    FROM past
    GROUP BY ALL
)
SELECT customer_id, item_name, as_of_date, days AS purchase_day_count_of_this_item,
       since_last AS days_since_last_order_of_this_item,
       since_first AS days_since_first_order_of_this_item,
       last_quantity AS last_quantity_of_this_item, total / days AS mean_quantity_of_this_item_till_now,
       total AS total_quantity_of_this_item_till_now, greatest(largest, 0) AS max_quantity_of_this_item,
       item_quantity_last7d, item_quantity_last14d, item_quantity_last30d,
       gap AS avg_days_between_item_orders, since_last / gap AS stop_ratio,
       len([d FOR d IN dates IF as_of_date - d BETWEEN 1 AND since_last - 1])::INT
           AS orders_since_last_purchase_of_item,
       usual AS general_warehouse_of_this_item_till_now, last_warehouse AS last_warehouse_of_this_item
FROM totals JOIN usual USING (customer_id, item_name, as_of_date) JOIN visits USING (customer_id)
