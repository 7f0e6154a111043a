-- uses: forecast_alignment
WITH errors AS (
    SELECT *, abs(persistence_baseline - actual_quantity) AS persistence_error,
           abs(historical_mean_baseline - actual_quantity) AS mean_error
    FROM forecast_alignment
), totals AS (
    SELECT count(*) AS row_count, coalesce(sum(COLUMNS('_quantity$')), 0) FROM errors
), means AS (
    SELECT avg(abs_error) AS model_mae, avg(persistence_error) AS persistence_mae,
           avg(mean_error) AS historical_mean_mae, model_mae / nullif(persistence_mae, 0) AS mase_persistence,
           model_mae / nullif(historical_mean_mae, 0) AS mase_historical_mean,
           100 * avg((persistence_error - abs_error > 1e-9)::INT) AS wins_persistence_percent,
           100 * avg((mean_error - abs_error > 1e-9)::INT) AS wins_historical_mean_percent
    FROM errors
)
SELECT totals.*, if(actual_quantity > 0, useful_quantity / actual_quantity, NULL) AS vfr,
       if(actual_quantity > 0, excess_quantity / actual_quantity, NULL) AS osr,
       if(actual_quantity > 0, (predicted_quantity - actual_quantity) / actual_quantity, NULL) AS bias,
       excess_quantity / nullif(predicted_quantity, 0) AS excess_share, means.*
FROM totals, means
