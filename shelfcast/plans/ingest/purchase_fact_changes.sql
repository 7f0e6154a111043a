-- uses: purchase_days, merged_purchase_days
SELECT customer_id, item_name, order_date,
       CASE WHEN old.quantity IS NULL THEN 'inserted' WHEN new.quantity IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       old.quantity AS old_quantity, new.quantity AS new_quantity,
       old.warehouse_id AS old_warehouse_id, new.warehouse_id AS new_warehouse_id
FROM purchase_days AS old
FULL JOIN merged_purchase_days AS new USING (customer_id, item_name, order_date)
WHERE coalesce(abs(old.quantity - new.quantity) > 1e-9 OR old.warehouse_id <> new.warehouse_id, true)
