-- uses: order_calendar
SELECT first_date + unnest(range(today - first_date + 1))::INT AS as_of_date, first_date, today
FROM order_calendar
