-- uses: order_money
SELECT column_name, coalesce(warehouse_id::VARCHAR, 'all') AS scope, count(x) AS value_count,
       avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximum,
       avg((x = 0)::INT) AS zero_share
FROM order_money
GROUP BY column_name, ROLLUP (warehouse_id)
