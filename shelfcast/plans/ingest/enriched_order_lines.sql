-- uses: dated_orders
SELECT l.order_id, item_name, quantity, price_per_unit, l.amount, discount_amount, l.profit,
       o.order_id IS NOT NULL AS has_order, order_date, customer_id, warehouse_id, warehouse_name
FROM order_lines l
LEFT JOIN dated_orders o ON o.order_id = l.order_id
