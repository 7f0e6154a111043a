-- uses: forecast_alignment
SELECT as_of_date, count(*) AS series_count, sum(COLUMNS('_quantity$')),
       sum(useful_quantity) / sum(actual_quantity) AS vfr, sum(excess_quantity) / sum(actual_quantity) AS osr,
       sum(predicted_quantity - actual_quantity) / sum(actual_quantity) AS bias,
       sum(abs_error) / nullif(sum(abs(persistence_baseline - actual_quantity)), 0) AS mase_persistence,
       sum(abs_error) / nullif(sum(abs(historical_mean_baseline - actual_quantity)), 0) AS mase_historical_mean,
       avg(fill_rate) AS mean_fill_rate
FROM forecast_alignment
GROUP BY as_of_date
HAVING sum(actual_quantity) > 0
