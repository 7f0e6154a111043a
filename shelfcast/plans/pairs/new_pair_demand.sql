-- uses: purchase_days, calendar_dates
WITH coming AS (
    SELECT as_of_date, customer_id, item_name, first_purchase < as_of_date AS known, sum(quantity) AS quantity
    FROM (SELECT *, min(order_date) OVER (PARTITION BY customer_id, item_name) AS first_purchase
          FROM purchase_days)
    JOIN calendar_dates ON order_date BETWEEN as_of_date + 1 AND as_of_date + 14
    WHERE as_of_date > (SELECT min(order_date) FROM purchase_days) AND as_of_date <= today - 14
    GROUP BY ALL
)
SELECT as_of_date, sum(if(known, quantity, 0)) AS known_quantity, sum(if(known, 0, quantity)) AS new_quantity,
       count(*) FILTER (known) AS known_pairs, count(*) FILTER (NOT known) AS new_pairs,
       new_quantity / sum(quantity) AS new_quantity_share, new_pairs / count(*) AS new_pair_share
FROM coming
GROUP BY as_of_date
HAVING sum(quantity) > 0
