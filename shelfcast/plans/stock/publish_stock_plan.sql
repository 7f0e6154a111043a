WITH plan AS (
    SELECT warehouse_id, item_name, as_of_date,
           round_even(sum(greatest(planned_quantity, 0)), 2) AS predicted_quantity, count(*) AS pair_count,
           count(*) FILTER (round_even(planned_quantity, 2) >= 1) AS listed_pairs
    FROM planner_quantities
    WHERE as_of_date = (SELECT max(as_of_date) FROM planner_quantities)
    GROUP BY ALL
)
SELECT * EXCLUDE (as_of_date),
       row_number() OVER (ORDER BY predicted_quantity DESC, warehouse_id, item_name) AS plan_rank,
       as_of_date + 1 AS forecast_from, as_of_date + 14 AS forecast_to
FROM plan
WHERE predicted_quantity >= 1
