-- uses: pair_features, pair_labels
WITH wide AS (
    SELECT will_purchase_next14d = 1 AS bought, quantity_next14d AS y,
           f.* EXCLUDE (customer_id, item_name, as_of_date, general_warehouse_of_this_item_till_now,
                        last_warehouse_of_this_item)
    FROM pair_features f JOIN pair_labels USING (customer_id, item_name, as_of_date)
)
SELECT feature, avg((x IS NULL)::INT) AS null_share, avg(x) FILTER (NOT bought) AS mean_without_purchase,
       avg(x) FILTER (bought) AS mean_with_purchase,
       CASE WHEN count(DISTINCT x) FILTER (bought) > 1
             AND count(DISTINCT y) FILTER (bought AND x IS NOT NULL) > 1
            THEN round(corr(x, y) FILTER (bought), 9) END AS correlation
FROM wide UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (bought, y))))
GROUP BY feature
