-- uses: series_calendar
SELECT item_name, order_date,
       sum(if(warehouse_id = 1, quantity, 0)) AS warehouse_1,
       sum(if(warehouse_id = 2, quantity, 0)) AS warehouse_2,
       sum(if(warehouse_id = 3, quantity, 0)) AS warehouse_3,
       sum(if(warehouse_id = 4, quantity, 0)) AS warehouse_4,
       sum(if(warehouse_id = 5, quantity, 0)) AS warehouse_5,
       sum(if(warehouse_id = 6, quantity, 0)) AS warehouse_6,
       sum(if(warehouse_id BETWEEN 1 AND 6, 0, quantity)) AS warehouse_other
FROM series_calendar
GROUP BY ALL
