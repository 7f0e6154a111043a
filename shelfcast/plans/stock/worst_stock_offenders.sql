-- uses: stock_scorecard
SELECT level, measure,
       (row_number() OVER (PARTITION BY level, measure ORDER BY quantity DESC, warehouse_id, item_name))::INT
           AS offender_rank,
       warehouse_id, item_name, quantity, actual_quantity, predicted_quantity
FROM (SELECT *, unnest(['missed', 'excess']) AS measure, unnest([missed_quantity, excess_quantity]) AS quantity
      FROM stock_scorecard)
WHERE level <> 'warehouse'
QUALIFY offender_rank <= 20
