-- uses: customer_days
WITH peaks AS (
    SELECT customer_id, first(weekday ORDER BY days DESC, latest DESC) AS peak_order_day
    FROM (SELECT customer_id, (isodow(order_date) - 1)::INT AS weekday, count(*) AS days,
                 max(order_date) AS latest
          FROM customer_days GROUP BY ALL)
    GROUP BY ALL
), listed AS (
    SELECT customer_id, list(order_date ORDER BY order_date DESC) AS dates,
           list(net_order_amount ORDER BY order_date DESC) AS amounts
    FROM customer_days
    GROUP BY ALL
)
SELECT customer_id, len(dates)::INT AS total_orders, dates[-1] AS first_order_date,
       dates[1] AS last_1_order_date, dates[2] AS last_2_order_date, dates[3] AS last_3_order_date,
       amounts[1] AS last_1_net_order_amount, amounts[2] AS last_2_net_order_amount,
       amounts[3] AS last_3_net_order_amount, list_avg(amounts) AS mean_net_order_amount, peak_order_day
FROM listed JOIN peaks USING (customer_id)
