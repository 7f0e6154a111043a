-- uses: pair_labels
SELECT label_name, coalesce(label::VARCHAR, 'none') AS label_value, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM pair_labels) AS share,
       avg(quantity_next14d) AS mean_quantity, max(quantity_next14d) AS max_quantity
FROM (SELECT quantity_next14d, unnest(['will_purchase_next14d', 'mode_warehouse_next14d']) AS label_name,
             unnest([will_purchase_next14d, mode_warehouse_next14d]) AS label
      FROM pair_labels)
GROUP BY label_name, label
