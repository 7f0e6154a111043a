-- uses: series_calendar
WITH daily AS (
    SELECT warehouse_id, item_name, order_date, quantity AS local_quantity,
           greatest(sum(quantity) OVER item - quantity, 0) AS other_quantity,
           sum(quantity) OVER item AS item_quantity,
           sum(quantity) OVER (PARTITION BY warehouse_id, order_date) AS warehouse_quantity
    FROM series_calendar
    WINDOW item AS (PARTITION BY item_name, order_date)
)
SELECT *, sum(local_quantity) OVER week AS local_7d, sum(other_quantity) OVER week AS other_7d,
       sum(item_quantity) OVER week AS item_7d, sum(warehouse_quantity) OVER week AS warehouse_7d
FROM daily
WINDOW week AS (PARTITION BY warehouse_id, item_name ORDER BY order_date ROWS 6 PRECEDING)
