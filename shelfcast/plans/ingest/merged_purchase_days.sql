-- uses: merge_order_exports, load_line_exports
SELECT customer_id, item_name, order_date, sum(coalesce(quantity, 0)) AS quantity,
       first(warehouse_id ORDER BY order_id DESC, warehouse_id DESC) AS warehouse_id
FROM (
    SELECT order_id, item_name, quantity
    FROM load_line_exports
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY file_id DESC, line_no DESC) = 1
    UNION ALL
    SELECT order_id, item_name, quantity
    FROM order_lines
    ANTI JOIN load_line_exports USING (order_item_id)
)
JOIN merge_order_exports USING (order_id)
WHERE order_date IS NOT NULL AND item_name IS NOT NULL
GROUP BY ALL
