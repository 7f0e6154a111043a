-- uses: series_calendar
WITH active AS (
    SELECT * FROM series_calendar
    WINDOW w AS (PARTITION BY warehouse_id, item_name)
    QUALIFY count(*) FILTER (quantity <> 0) OVER w >= 5 AND min(quantity) OVER w < max(quantity) OVER w
), curves AS (
    SELECT s.warehouse_id AS source_warehouse_id, d.warehouse_id AS destination_warehouse_id, s.item_name,
           days, round(corr(s.quantity, d.quantity), 9) AS correlation
    FROM (FROM active, range(31) r(days)) s
    JOIN active d ON d.item_name = s.item_name AND d.order_date = s.order_date + days::INT
                 AND d.warehouse_id <> s.warehouse_id
    GROUP BY ALL
    HAVING count(*) >= 10 AND min(s.quantity) < max(s.quantity) AND min(d.quantity) < max(d.quantity)
)
SELECT source_warehouse_id, destination_warehouse_id, count(*) AS item_count,
       avg(correlation) AS mean_best_corr, avg(days) AS mean_best_lag
FROM (FROM curves
      QUALIFY row_number() OVER (PARTITION BY source_warehouse_id, destination_warehouse_id, item_name
                                 ORDER BY correlation DESC, days) = 1)
GROUP BY ALL
