-- uses: dense_series_demand, lead_lag_curves
WITH best AS (
    SELECT warehouse_id, item_name,
           first(lag_days ORDER BY correlation DESC NULLS LAST, lag_days) AS best_lag_days,
           max(correlation) AS best_corr, max(correlation) FILTER (lag_days = 0) AS corr_lag0,
           max(correlation) FILTER (lag_days = 7) AS corr_lag7,
           max(correlation) FILTER (lag_days = 14) AS corr_lag14
    FROM lead_lag_curves
    GROUP BY ALL
), varying AS (
    SELECT warehouse_id, item_name, sum(local_quantity) AS local_total, sum(other_quantity) AS other_total,
           count(*) FILTER (local_quantity <> 0)::INT AS local_nonzero_days,
           count(*) FILTER (other_quantity <> 0)::INT AS other_nonzero_days
    FROM dense_series_demand
    GROUP BY ALL
    HAVING min(local_quantity) < max(local_quantity) AND min(other_quantity) < max(other_quantity)
)
SELECT * FROM best JOIN varying USING (warehouse_id, item_name)
