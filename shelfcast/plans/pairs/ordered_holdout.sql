-- uses: price_demand_features
SELECT customer_id, item_name, warehouse_id, order_date, row_position,
       if(row_position > n - ceil(n / 5), 'holdout', 'train') AS part
FROM (SELECT *, row_number() OVER (ORDER BY customer_id, item_name, warehouse_id, order_date) AS row_position,
             count(*) OVER () AS n
      FROM price_demand_features)
