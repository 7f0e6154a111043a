-- uses: purchase_days
SELECT item_name, count(*)::INT AS days_used, min(order_date) AS first_date, max(order_date) AS last_date,
       sum(quantity) AS quantity
FROM (SELECT item_name, order_date, sum(quantity) AS quantity
      FROM purchase_days
      GROUP BY item_name, order_date
      QUALIFY row_number() OVER (PARTITION BY item_name ORDER BY order_date DESC) <= 14)
GROUP BY ALL
