SELECT (row_number() OVER (ORDER BY count(*) DESC, rounded_value))::INT AS value_rank, rounded_value,
       count(*) AS row_count, count(*) / (SELECT count(planned_quantity) FROM planner_quantities) AS share,
       (SELECT count(DISTINCT planned_quantity) FROM planner_quantities) AS distinct_predictions
FROM (SELECT round_even(planned_quantity, 3) + 0 AS rounded_value FROM planner_quantities)
WHERE rounded_value IS NOT NULL
GROUP BY rounded_value
QUALIFY value_rank <= 30
