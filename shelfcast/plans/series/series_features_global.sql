-- uses: demand_windows
SELECT s.* EXCLUDE (customers), i.quantity_last7d AS global_item_quantity_last7d,
       i.quantity_last14d AS global_item_quantity_last14d, i.quantity_last30d AS global_item_quantity_last30d,
       i.max_daily_quantity_last7d AS global_item_max_daily_quantity_last7d,
       i.max_daily_quantity_last14d AS global_item_max_daily_quantity_last14d,
       i.std_daily_quantity_last14d AS global_item_std_last14d,
       i.std_daily_quantity_last30d AS global_item_std_last30d,
       i.purchase_days_last7d AS global_item_purchase_days_last7d,
       i.purchase_days_last14d AS global_item_purchase_days_last14d,
       i.purchase_days_last30d AS global_item_purchase_days_last30d,
       i.customers[1] AS global_item_unique_customers_last7d,
       i.customers[2] AS global_item_unique_customers_last14d,
       i.customers[3] AS global_item_unique_customers_last30d,
       i.local_growth_7_vs_prev7 AS global_item_growth_7_vs_prev7,
       i.local_growth_14_vs_prev14 AS global_item_growth_14_vs_prev14,
       i.customers[1] / greatest(i.customers[4], 1) AS global_customer_growth_7_vs_prev7,
       i.customers[2] / greatest(i.customers[5], 1) AS global_customer_growth_14_vs_prev14
FROM demand_windows s
JOIN demand_windows i ON i.item_name = s.item_name AND i.as_of_date = s.as_of_date
WHERE s.warehouse_id IS NOT NULL AND i.warehouse_id IS NULL
