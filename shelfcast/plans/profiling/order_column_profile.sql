WITH cells AS (
    SELECT 'order_headers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT * REPLACE (amount + 0 AS amount, discount + 0 AS discount,
                          net_order_amount + 0 AS net_order_amount, profit + 0 AS profit)
        FROM order_headers))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_lines', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT * REPLACE (quantity + 0 AS quantity, invoiced_quantity + 0 AS invoiced_quantity,
                          amount + 0 AS amount, discount_amount + 0 AS discount_amount,
                          profit + 0 AS profit)
        FROM order_lines))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       100 * (count(*) - count(cell)) / count(*) AS null_percent, count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY ALL
