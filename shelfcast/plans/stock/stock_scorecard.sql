-- uses: forecast_alignment
WITH totals AS (
    SELECT ['series', 'warehouse', 'item'][grouping(warehouse_id, item_name) + 1] AS level,
           warehouse_id, item_name, count(DISTINCT as_of_date)::INT AS days_present, sum(COLUMNS('_quantity$'))
    FROM forecast_alignment
    GROUP BY GROUPING SETS ((warehouse_id, item_name), (warehouse_id), (item_name))
)
SELECT *, if(actual_quantity > 0, useful_quantity / actual_quantity, NULL) AS vfr,
       if(actual_quantity > 0, excess_quantity / actual_quantity, NULL) AS osr,
       if(actual_quantity > 0, missed_quantity / actual_quantity, NULL) AS miss_rate,
       if(actual_quantity > 0, (predicted_quantity - actual_quantity) / actual_quantity, NULL) AS bias,
       if(predicted_quantity > 0, excess_quantity / predicted_quantity, NULL) AS excess_share
FROM totals
