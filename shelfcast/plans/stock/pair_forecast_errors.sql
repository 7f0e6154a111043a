-- uses: pair_labels
SELECT scope, count(*) AS row_count, avg(abs(p - a)) AS mae, sqrt(avg((p - a) ** 2)) AS rmse,
       CASE WHEN min(a) < max(a) THEN 1 - avg((p - a) ** 2) / var_pop(a) END AS r2
FROM (SELECT unnest(['all', warehouse_id::VARCHAR]) AS scope, greatest(planned_quantity, 0) AS p,
             quantity_next14d AS a
      FROM planner_quantities JOIN pair_labels USING (customer_id, item_name, as_of_date)
      WHERE planned_quantity IS NOT NULL)
GROUP BY scope
