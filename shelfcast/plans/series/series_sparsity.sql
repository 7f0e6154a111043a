-- uses: series_features
SELECT warehouse_id, item_name, count(*)::INT AS history_rows, count(*) < 30 AS under_30,
       count(*) < 60 AS under_60,
       row_number() OVER (ORDER BY count(*), warehouse_id, item_name) <= 20 AS among_sparsest
FROM series_features
GROUP BY warehouse_id, item_name
