-- uses: purchase_days, calendar_dates
-- Trailing windows per series and, with a null warehouse, per item.
WITH sold AS (
    SELECT warehouse_id, item_name, order_date, sum(quantity) AS quantity, list(customer_id) AS buyers
    FROM purchase_days
    GROUP BY item_name, order_date, ROLLUP (warehouse_id)
), daily AS (
    SELECT k.warehouse_id, k.item_name, as_of_date, coalesce(quantity, 0) AS q, coalesce(buyers, []) AS buyers
    FROM (SELECT warehouse_id, item_name, min(order_date) AS first_sale FROM sold GROUP BY ALL) k
    JOIN calendar_dates ON as_of_date BETWEEN first_sale AND today - 14
    LEFT JOIN sold s ON s.warehouse_id IS NOT DISTINCT FROM k.warehouse_id
                    AND s.item_name = k.item_name AND order_date = as_of_date
), windows AS (
    SELECT warehouse_id, item_name, as_of_date,
           coalesce(sum(q) OVER w7, 0) AS quantity_last7d, coalesce(sum(q) OVER w14, 0) AS quantity_last14d,
           coalesce(sum(q) OVER w30, 0) AS quantity_last30d, lag(q, 1, 0) OVER w AS quantity_yesterday,
           lag(q, 7, 0) OVER w AS quantity_7_days_ago, lag(q, 14, 0) OVER w AS quantity_14_days_ago,
           coalesce(max(q) OVER w7, 0) AS max_daily_quantity_last7d,
           coalesce(max(q) OVER w14, 0) AS max_daily_quantity_last14d,
           (count(*) FILTER (q > 0) OVER w7)::INT AS purchase_days_last7d,
           (count(*) FILTER (q > 0) OVER w14)::INT AS purchase_days_last14d,
           (count(*) FILTER (q > 0) OVER w30)::INT AS purchase_days_last30d,
           (as_of_date - max(as_of_date) FILTER (q > 0) OVER past)::INT AS days_since_last_purchase,
           (as_of_date - min(as_of_date) FILTER (q > 0) OVER past)::INT AS days_since_first_purchase,
           coalesce(stddev_samp(q) OVER w14, 0) AS std_daily_quantity_last14d,
           coalesce(stddev_samp(q) OVER w30, 0) AS std_daily_quantity_last30d,
           coalesce(sum(q) OVER w7, 0) / greatest(sum(q) OVER before7, 1) AS local_growth_7_vs_prev7,
           coalesce(sum(q) OVER w14, 0) / greatest(sum(q) OVER before14, 1) AS local_growth_14_vs_prev14,
           [list(buyers) OVER w7, list(buyers) OVER w14, list(buyers) OVER w30,
            list(buyers) OVER before7, list(buyers) OVER before14] AS customers
    FROM daily
    WINDOW w AS (PARTITION BY warehouse_id, item_name ORDER BY as_of_date),
           past AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           w7 AS (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           w14 AS (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
           w30 AS (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
           before7 AS (w ROWS BETWEEN 14 PRECEDING AND 8 PRECEDING),
           before14 AS (w ROWS BETWEEN 28 PRECEDING AND 15 PRECEDING)
)
SELECT * REPLACE ([coalesce(list_unique(flatten(days)), 0)::BIGINT FOR days IN customers] AS customers)
FROM windows
