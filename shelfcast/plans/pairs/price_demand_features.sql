-- uses: purchases_by_warehouse
WITH spans AS (
    SELECT customer_id, item_name, warehouse_id, min(order_date) AS first_date, max(order_date) AS last_date
    FROM purchases_by_warehouse
    WHERE order_date >= (SELECT max(order_date) - 150 FROM purchases_by_warehouse)
    GROUP BY ALL
    HAVING count(*) >= 10
), daily AS (
    SELECT customer_id, item_name, warehouse_id, order_date, (order_date - first_date)::INT AS trend,
           coalesce(quantity, 0) AS q, coalesce(price_per_unit, 0) AS price,
           coalesce(discount_amount, 0)::DECIMAL(18, 2) AS discount
    FROM (SELECT *, first_date + unnest(range(last_date - first_date + 1))::INT AS order_date FROM spans)
    LEFT JOIN purchases_by_warehouse USING (customer_id, item_name, warehouse_id, order_date)
), weeks AS (
    SELECT *, [x - list_avg(week) FOR x IN week] AS centred, len(week) = 7 AND list_min(week) < list_max(week) AS varies
    FROM (SELECT *, list(q) OVER (PARTITION BY customer_id, item_name, warehouse_id
                                  ORDER BY order_date ROWS 6 PRECEDING) AS week
          FROM daily)
)
SELECT customer_id, item_name, warehouse_id, order_date, q AS quantity,
       if(trend >= 6, list_avg(week), 0) AS rolling_7,
       if(trend >= 13, avg(q) OVER (w ROWS 13 PRECEDING), 0) AS rolling_14,
       if(trend >= 27, avg(q) OVER (w ROWS 27 PRECEDING), 0) AS rolling_28,
       if(trend >= 6, avg(price) OVER (w ROWS 6 PRECEDING), 0) AS rolling_price,
       if(trend >= 6, sum(discount) OVER (w ROWS 6 PRECEDING), 0)::DOUBLE AS rolling_discount,
       if(varies, list_var_samp(week), 0) AS rolling_var,
       if(varies, round(7 / 30 * list_sum([x ** 3 FOR x IN centred]) / list_var_samp(week) ** 1.5, 9), 0)
           AS rolling_skew,
       lag(q, 1, 0) OVER w AS lag_quantity_1, lag(q, 7, 0) OVER w AS lag_quantity_7,
       lag(q, 14, 0) OVER w AS lag_quantity_14, lag(q, 30, 0) OVER w AS lag_quantity_30,
       (isodow(order_date) - 1)::INT AS dayofweek, month(order_date)::INT AS month,
       (isodow(order_date) >= 6)::INT AS is_weekend, trend
FROM weeks
WINDOW w AS (PARTITION BY customer_id, item_name, warehouse_id ORDER BY order_date)
