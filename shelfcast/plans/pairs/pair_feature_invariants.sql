-- uses: pair_features
WITH names AS (
    SELECT unnest(range(1, 7)) AS position,
           unnest(['negative_recency', 'negative_age', 'no_purchase_days', 'last_above_total',
                   'week_above_fortnight', 'fortnight_above_month']) AS check_name
), checked AS (
    SELECT customer_id, item_name, unnest(range(1, 7)) AS position, unnest([
        days_since_last_order_of_this_item < 0,
        days_since_first_order_of_this_item < 0,
        purchase_day_count_of_this_item = 0,
        last_quantity_of_this_item - total_quantity_of_this_item_till_now > 1e-9,
        item_quantity_last7d - item_quantity_last14d > 1e-9,
        item_quantity_last14d - item_quantity_last30d > 1e-9]) AS failed
    FROM pair_features
)
SELECT check_name, count(failed) AS rows_checked, count(*) FILTER (failed) AS violations,
       count(DISTINCT (customer_id, item_name)) FILTER (failed) AS pairs_affected
FROM names LEFT JOIN checked USING (position)
GROUP BY ALL
