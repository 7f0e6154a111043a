-- uses: demand_windows
SELECT * EXCLUDE (customers), customers[1] AS local_unique_customers_last7d,
       customers[2] AS local_unique_customers_last14d, customers[3] AS local_unique_customers_last30d,
       customers[1] / greatest(customers[4], 1) AS local_unique_customers_growth_7_vs_prev7,
       customers[2] / greatest(customers[5], 1) AS local_unique_customers_growth_14_vs_prev14,
       (isodow(as_of_date) - 1)::INT AS weekday
FROM demand_windows
WHERE warehouse_id IS NOT NULL AND days_since_first_purchase IS NOT NULL
