-- uses: spike_alignment, purchase_days
WITH weeks AS (
    SELECT warehouse_id, item_name, spike_date, customer_id,
           coalesce(sum(quantity) FILTER (order_date BETWEEN spike_date - 6 AND spike_date), 0) AS spike,
           coalesce(sum(quantity) FILTER (order_date BETWEEN spike_date - 13 AND spike_date - 7), 0) AS previous
    FROM spike_alignment JOIN purchase_days USING (warehouse_id, item_name)
    WHERE relative_day = 0
    GROUP BY ALL
), marked AS (
    SELECT *, round(spike, 9) > 0 AS buys, round(previous, 9) > 0 AS bought FROM weeks
)
SELECT warehouse_id, item_name, spike_date, sum(spike) AS spike_quantity, sum(previous) AS previous_quantity,
       count(*) FILTER (buys) AS buyers, count(*) FILTER (bought) AS previous_buyers,
       count(*) FILTER (buys AND NOT bought) AS activated_buyers,
       coalesce(sum(spike) FILTER (buys AND NOT bought), 0) / sum(spike) FILTER (buys) AS activated_share,
       first(customer_id ORDER BY round(spike, 9) DESC, customer_id) AS top_customer_id,
       max(spike) / sum(spike) FILTER (buys) AS top_share
FROM marked
GROUP BY warehouse_id, item_name, spike_date
