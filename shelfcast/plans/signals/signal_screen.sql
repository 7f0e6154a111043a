-- uses: forecast_alignment, dense_series_demand, item_adoption
WITH worst AS (
    SELECT warehouse_id, item_name
    FROM forecast_alignment SEMI JOIN purchase_days USING (warehouse_id, item_name)
    GROUP BY warehouse_id, item_name
    ORDER BY sum(missed_quantity) DESC, warehouse_id, item_name
    LIMIT 8
), wide AS (
    SELECT warehouse_id, item_name, order_date, local_quantity AS y, other_7d, item_7d, warehouse_7d,
           sum(coalesce(unique_customers, 0)::DOUBLE) OVER week AS customers_7d,
           sum(coalesce(active_warehouses, 0)::DOUBLE) OVER week AS active_warehouses_7d
    FROM dense_series_demand JOIN worst USING (warehouse_id, item_name)
    LEFT JOIN item_adoption USING (item_name, order_date)
    WINDOW week AS (PARTITION BY warehouse_id, item_name ORDER BY order_date ROWS 6 PRECEDING)
), lagged AS (
    SELECT *, lag(level, days) OVER (PARTITION BY warehouse_id, item_name, signal, days ORDER BY order_date) AS x
    FROM (UNPIVOT wide ON COLUMNS('_7d$') INTO NAME signal VALUE level), range(31) r(days)
), curves AS (
    SELECT warehouse_id, item_name, signal, days::INT AS days,
           CASE WHEN count(x) >= 10 AND min(x) < max(x) AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
                THEN round(corr(x, y), 9) END AS correlation
    FROM lagged
    GROUP BY ALL
)
SELECT warehouse_id, item_name, signal, first(days ORDER BY correlation DESC NULLS LAST, days) AS best_lag_days,
       max(correlation) AS best_corr, max(correlation) FILTER (days = 0) AS corr_lag0,
       max(correlation) FILTER (days = 7) AS corr_lag7, max(correlation) FILTER (days = 14) AS corr_lag14,
       max(correlation) FILTER (days = 21) AS corr_lag21
FROM curves
GROUP BY ALL
