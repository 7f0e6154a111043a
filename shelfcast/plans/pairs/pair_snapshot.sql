-- uses: pair_features, order_calendar
SELECT * FROM pair_features WHERE as_of_date = (SELECT today FROM order_calendar)
