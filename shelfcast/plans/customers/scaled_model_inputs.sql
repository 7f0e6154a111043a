-- uses: customer_features, order_calendar
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY as_of_date) AS position, count(DISTINCT as_of_date) OVER () AS n
    FROM customer_features
    WHERE as_of_date <= (SELECT today - 14 FROM order_calendar)
), filled AS (
    SELECT customer_id, as_of_date,
           CASE WHEN position <= floor(0.7::DOUBLE * n) THEN 'train'
                WHEN position <= floor(0.85::DOUBLE * n) THEN 'validation' ELSE 'test' END AS part,
           coalesce(COLUMNS(* EXCLUDE (customer_id, as_of_date, position, n)), -1)::DOUBLE
    FROM numbered
)
SELECT customer_id, as_of_date, part,
       (COLUMNS(* EXCLUDE (customer_id, as_of_date, part))
        - avg(if(part = 'train', COLUMNS(* EXCLUDE (customer_id, as_of_date, part)), NULL)) OVER ())
       / coalesce(nullif(stddev_pop(
           if(part = 'train', COLUMNS(* EXCLUDE (customer_id, as_of_date, part)), NULL)) OVER (), 0), 1)
FROM filled
