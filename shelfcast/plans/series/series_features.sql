-- uses: demand_windows
SELECT * EXCLUDE (std_daily_quantity_last14d, std_daily_quantity_last30d, local_growth_7_vs_prev7,
                  local_growth_14_vs_prev14, customers),
       (isodow(as_of_date) - 1)::INT AS weekday,
       quantity_last14d / greatest(quantity_last30d, 1) AS active_ratio,
       quantity_last7d / greatest(quantity_last14d, 1) AS recent_ratio,
       quantity_last7d / greatest(quantity_last30d, 1) AS trend_ratio
FROM demand_windows
WHERE warehouse_id IS NOT NULL AND days_since_first_purchase IS NOT NULL
