-- uses: purchase_days, order_calendar
SELECT customer_id, count(DISTINCT item_name) AS catalogue_size
FROM purchase_days
WHERE order_date < (SELECT today FROM order_calendar)
GROUP BY ALL
