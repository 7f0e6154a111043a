-- uses: dated_orders
SELECT min(order_date) AS first_date, max(order_date) AS today FROM dated_orders
