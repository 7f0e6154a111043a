-- uses: forecast_alignment
SELECT *, zero_dates / (SELECT count(*) FROM forecast_alignment) AS row_share,
       predicted_quantity / (SELECT nullif(sum(excess_quantity), 0) FROM forecast_alignment) AS excess_share,
       row_number() OVER (ORDER BY predicted_quantity DESC, warehouse_id, item_name) <= 20 AS among_worst
FROM (SELECT warehouse_id, item_name, count(*)::INT AS zero_dates, sum(predicted_quantity) AS predicted_quantity
      FROM forecast_alignment
      WHERE actual_quantity = 0
      GROUP BY ALL)
