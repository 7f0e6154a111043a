-- uses: order_money
WITH extremes AS (
    SELECT column_name, min(x) AS lo, max(x) AS hi FROM order_money WHERE x IS NOT NULL GROUP BY ALL
), binned AS (
    SELECT column_name, if(hi = lo, 0, least(floor((x - lo) * 100 / (hi - lo)), 99))::INT AS bin, x
    FROM order_money JOIN extremes USING (column_name)
)
SELECT column_name, bin, lo + bin * (hi - lo) / 100 AS bin_start,
       lo + (bin + 1) * (hi - lo) / 100 AS bin_end, count(x) AS value_count
FROM (SELECT *, unnest(range(100))::INT AS bin FROM extremes)
LEFT JOIN binned USING (column_name, bin)
GROUP BY ALL
