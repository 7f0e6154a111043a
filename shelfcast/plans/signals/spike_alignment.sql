-- uses: dense_series_demand
WITH limited AS (
    SELECT *, greatest(1000, quantile_cont(local_7d, 0.9) OVER (PARTITION BY warehouse_id, item_name)) AS threshold
    FROM dense_series_demand
), spiked AS (
    SELECT *, min(order_date) FILTER (local_7d - threshold > 1e-9)
                  OVER (PARTITION BY warehouse_id, item_name) AS spike_date
    FROM limited
)
SELECT warehouse_id, item_name, (order_date - spike_date)::INT AS relative_day, spike_date, threshold,
       local_7d, other_7d, item_7d, warehouse_7d
FROM spiked
WHERE abs(order_date - spike_date) <= 30
