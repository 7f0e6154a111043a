SELECT customer_id, item_name, order_date, sum(coalesce(quantity, 0)) AS quantity, count(*) AS line_count,
       first(warehouse_id ORDER BY order_id DESC, warehouse_id DESC) AS warehouse_id
FROM (SELECT DISTINCT * EXCLUDE (received_at)
      FROM line_feed
      WHERE item_name IS NOT NULL
        AND floor((epoch(received_at) - epoch(order_date)) / 86400) BETWEEN 0 AND 2)
GROUP BY ALL
