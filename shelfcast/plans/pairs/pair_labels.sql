-- uses: purchase_days, calendar_dates
WITH per_warehouse AS (
    SELECT k.customer_id, k.item_name, as_of_date, warehouse_id, count(*) AS days,
           max(order_date) AS latest, coalesce(sum(quantity), 0) AS quantity
    FROM (SELECT customer_id, item_name, min(order_date) AS first_purchase FROM purchase_days GROUP BY ALL) k
    JOIN calendar_dates ON as_of_date > first_purchase AND as_of_date <= today - 14
    LEFT JOIN purchase_days p ON p.customer_id = k.customer_id AND p.item_name = k.item_name
                             AND order_date BETWEEN as_of_date + 1 AND as_of_date + 14
    GROUP BY ALL
)
SELECT customer_id, item_name, as_of_date, sum(quantity) AS quantity_next14d,
       (sum(quantity) > 0)::INT AS will_purchase_next14d,
       first(warehouse_id ORDER BY days DESC, latest DESC) AS mode_warehouse_next14d
FROM per_warehouse
GROUP BY ALL
