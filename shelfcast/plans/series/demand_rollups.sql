-- uses: purchase_days
SELECT ['series', 'warehouse', 'item', 'all'][grouping(warehouse_id, item_name) + 1] AS level,
       order_date, warehouse_id, item_name, sum(quantity) AS quantity
FROM purchase_days
GROUP BY order_date, CUBE (warehouse_id, item_name)
