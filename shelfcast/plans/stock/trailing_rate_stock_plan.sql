-- uses: pair_snapshot
SELECT general_warehouse_of_this_item_till_now AS warehouse_id, item_name,
       round_even(sum(greatest(item_quantity_last30d * 14 / 30, 0)), 2) AS predicted_quantity,
       count(*) AS pair_count, as_of_date + 1 AS forecast_from, as_of_date + 14 AS forecast_to
FROM pair_snapshot
GROUP BY ALL
HAVING predicted_quantity >= 1
