-- uses: customer_days, calendar_dates
WITH flagged AS (
    SELECT customer_id, as_of_date,
           [list_contains(dates, as_of_date + i::INT)::INT FOR i IN range(1, 15)] AS order_days
    FROM (SELECT customer_id, list(order_date) AS dates FROM customer_days GROUP BY ALL)
    JOIN calendar_dates ON as_of_date <= today - 14
)
SELECT *, list_sum(order_days)::INT AS target_order_count,
       [flag / greatest(list_sum(order_days), 1) FOR flag IN order_days] AS day_shares
FROM flagged
