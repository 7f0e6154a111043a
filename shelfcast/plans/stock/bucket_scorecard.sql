-- uses: forecast_alignment
SELECT ['0', '1-10', '11-50', '51-100', '101-500', '501-1000', '1000+'][bucket_order] AS bucket, bucket_order,
       count(*) AS row_count, sum(COLUMNS('_quantity$')),
       if(sum(actual_quantity) > 0, sum(useful_quantity) / sum(actual_quantity), NULL) AS vfr,
       if(sum(actual_quantity) > 0, sum(excess_quantity) / sum(actual_quantity), NULL) AS osr,
       avg(abs_error) AS mae, median(actual_quantity) AS median_actual, avg(actual_quantity) AS mean_actual,
       avg(predicted_quantity) AS mean_prediction, avg(relative_error) AS mean_relative_error,
       avg(fill_rate) AS mean_fill_rate, avg(overstock_ratio) AS mean_overstock_ratio
FROM (SELECT *, 1 + len([b FOR b IN [0, 10, 50, 100, 500, 1000] IF actual_quantity > b])::INT AS bucket_order
      FROM forecast_alignment)
GROUP BY bucket_order
