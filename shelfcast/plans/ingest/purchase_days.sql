-- uses: enriched_order_lines
SELECT customer_id, item_name, order_date, sum(coalesce(quantity, 0)) AS quantity,
       first(warehouse_id ORDER BY order_id DESC, warehouse_id DESC) AS warehouse_id
FROM enriched_order_lines
WHERE order_date IS NOT NULL AND item_name IS NOT NULL
GROUP BY ALL
