-- uses: purchase_days
SELECT customer_id, item_name, order_date, warehouse_id, quantity, series_quantity
FROM (SELECT *, sum(quantity) OVER (PARTITION BY warehouse_id, item_name) AS series_quantity FROM purchase_days)
QUALIFY series_quantity = max(series_quantity) OVER ()
