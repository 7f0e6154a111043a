-- uses: customer_features, order_calendar
WITH recent AS (
    SELECT * FROM customer_features WHERE as_of_date >= (SELECT today - 13 FROM order_calendar)
), carried AS (
    SELECT customer_id, count(*) FILTER (known_on < (SELECT today FROM order_calendar))::INT AS carried_features
    FROM (SELECT customer_id, name, max(as_of_date) AS known_on
          FROM (UNPIVOT recent ON COLUMNS(* EXCLUDE (customer_id, as_of_date)))
          GROUP BY ALL)
    GROUP BY ALL
), latest AS (
    SELECT customer_id, max(as_of_date) AS as_of_date,
           coalesce(arg_max(COLUMNS(* EXCLUDE (customer_id, as_of_date)), as_of_date), -1)
    FROM recent
    GROUP BY customer_id
)
SELECT * FROM latest JOIN carried USING (customer_id)
