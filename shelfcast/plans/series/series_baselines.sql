-- uses: purchase_days, calendar_dates
SELECT warehouse_id, item_name, as_of_date,
       sum(if(order_date - as_of_date BETWEEN 1 AND 14, quantity, 0)) AS actual_quantity,
       sum(if(as_of_date - order_date BETWEEN 1 AND 14, quantity, 0)) AS persistence_baseline,
       14 * sum(if(order_date < as_of_date, quantity, 0)) / greatest(as_of_date - first_sale, 1)
           AS historical_mean_baseline
FROM (SELECT *, min(order_date) OVER () AS first_sale FROM purchase_days)
JOIN calendar_dates ON as_of_date BETWEEN first_sale AND today - 14
GROUP BY warehouse_id, item_name, as_of_date, first_sale
