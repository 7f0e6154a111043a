-- uses: enriched_order_lines
SELECT customer_id, item_name, warehouse_id, order_date,
       sum(coalesce(quantity, 0)) AS quantity, avg(price_per_unit) AS price_per_unit,
       sum(coalesce(discount_amount, 0)::DECIMAL(18, 2))::DOUBLE AS discount_amount,
       sum(coalesce(amount, 0)::DECIMAL(18, 2))::DOUBLE AS amount,
       sum(coalesce(profit, 0)::DECIMAL(18, 2))::DOUBLE AS profit
FROM enriched_order_lines
WHERE order_date IS NOT NULL AND item_name IS NOT NULL
GROUP BY ALL
