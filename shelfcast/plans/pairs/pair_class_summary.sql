-- uses: pair_features, pair_labels
SELECT column_name, will_purchase_next14d, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS minimum, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS maximum, avg((x = 0)::INT) AS zero_share
FROM (SELECT will_purchase_next14d,
             unnest(['quantity_next14d', 'purchase_day_count_of_this_item', 'stop_ratio']) AS column_name,
             unnest([quantity_next14d, purchase_day_count_of_this_item, stop_ratio]) AS x
      FROM pair_features JOIN pair_labels USING (customer_id, item_name, as_of_date))
GROUP BY ALL
