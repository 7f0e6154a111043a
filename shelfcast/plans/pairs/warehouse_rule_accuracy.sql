-- uses: pair_features, pair_labels
WITH buying AS (
    SELECT mode_warehouse_next14d AS actual, general_warehouse_of_this_item_till_now AS predicted,
           dense_rank() OVER (ORDER BY as_of_date) AS position, count(DISTINCT as_of_date) OVER () AS n
    FROM pair_labels JOIN pair_features USING (customer_id, item_name, as_of_date)
    WHERE quantity_next14d > 0
), counts AS (
    SELECT if(position <= floor(0.85::DOUBLE * n), 'validation', 'test') AS part, warehouse_id,
           count(*) FILTER (actual = warehouse_id) AS support,
           count(*) FILTER (predicted = warehouse_id) AS predicted_rows,
           count(*) FILTER (actual = predicted) AS hits
    FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS warehouse_id FROM buying)
    WHERE position > floor(0.7::DOUBLE * n)
    GROUP BY ALL
), scores AS (
    SELECT *, hits / greatest(predicted_rows, 1) AS "precision", hits / greatest(support, 1) AS recall,
           2 * hits / (support + predicted_rows) AS f1
    FROM counts
)
SELECT *, sum(hits) OVER w / sum(support) OVER w AS accuracy, avg(f1) OVER w AS macro_f1
FROM scores
WINDOW w AS (PARTITION BY part)
