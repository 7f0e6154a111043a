-- uses: customer_features, customer_order_labels
WITH days AS (
    SELECT customer_id, as_of_date, i::INT AS future_day, order_days[i] AS label,
           (isodow(as_of_date + i::INT) - 1)::INT AS weekday, peak_order_day_till_now AS peak
    FROM customer_order_labels JOIN customer_features USING (customer_id, as_of_date), range(1, 15) r(i)
)
SELECT customer_id, as_of_date, future_day, weekday AS future_day_of_week,
       coalesce(weekday = peak, false)::INT AS is_peak_weekday,
       coalesce(least(abs(weekday - peak), 7 - abs(weekday - peak)), -1) AS distance_from_peak_day,
       round(sin(2 * pi() * future_day / 14), 9) + 0 AS sin_future_day,
       round(cos(2 * pi() * future_day / 14), 9) AS cos_future_day, label
FROM days
