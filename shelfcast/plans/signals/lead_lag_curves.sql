-- uses: dense_series_demand
WITH lagged AS (
    SELECT warehouse_id, item_name, days::INT AS lag_days, local_quantity AS y,
           lag(other_quantity, days) OVER (PARTITION BY warehouse_id, item_name, days ORDER BY order_date) AS x
    FROM dense_series_demand, range(31) r(days)
)
SELECT warehouse_id, item_name, lag_days, count(x)::INT AS points,
       CASE WHEN count(x) >= 10 AND min(x) < max(x) AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
            THEN round(corr(x, y), 9) END AS correlation
FROM lagged
GROUP BY ALL
