-- uses: order_money
WITH names AS (SELECT unnest(['amount', 'discount', 'net_order_amount', 'profit']) AS name),
both_present AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.x, b.x AS y
    FROM order_money a JOIN order_money b USING (row_id)
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL
)
SELECT column_a, column_b, count(x) AS row_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 9) END AS correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a, names b)
LEFT JOIN both_present USING (column_a, column_b)
GROUP BY ALL
