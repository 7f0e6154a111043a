-- uses: dated_orders
SELECT customer_id, order_date, count(*) AS num_orders,
       sum(coalesce(net_order_amount, 0)::DECIMAL(18, 2))::DOUBLE AS net_order_amount,
       sum(coalesce(profit, 0)::DECIMAL(18, 2))::DOUBLE AS net_profit
FROM dated_orders
WHERE order_date IS NOT NULL
GROUP BY ALL
