-- uses: series_baselines
WITH planned AS (
    SELECT warehouse_id, item_name, as_of_date, sum(greatest(planned_quantity, 0)) AS planned
    FROM planner_quantities
    GROUP BY ALL
), aligned AS (
    SELECT *, coalesce(actual_quantity, 0) AS a, coalesce(planned, 0) AS p
    FROM series_baselines FULL JOIN planned USING (warehouse_id, item_name, as_of_date)
)
SELECT warehouse_id, item_name, as_of_date, a AS actual_quantity, p AS predicted_quantity,
       least(a, p) AS useful_quantity, greatest(p - a, 0) AS excess_quantity,
       greatest(a - p, 0) AS missed_quantity, coalesce(persistence_baseline, 0) AS persistence_baseline,
       coalesce(historical_mean_baseline, 0) AS historical_mean_baseline,
       excess_quantity + missed_quantity AS abs_error, if(a > 0, useful_quantity / a, NULL) AS fill_rate,
       if(a > 0, excess_quantity / a, NULL) AS overstock_ratio,
       if(a > 0, abs_error / a, NULL) AS relative_error, if(p > 0, excess_quantity / p, NULL) AS excess_share
FROM aligned
WHERE as_of_date IN (SELECT as_of_date FROM planned INTERSECT SELECT as_of_date FROM series_baselines)
