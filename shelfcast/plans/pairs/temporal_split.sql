-- uses: pair_labels
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY as_of_date) AS position FROM pair_labels
), cuts AS (
    SELECT n, floor(0.85::DOUBLE * n) AS b, unnest(['70_15_15', 'nested_85']) AS scheme,
           unnest([floor(0.7::DOUBLE * n), floor(0.85::DOUBLE * floor(0.85::DOUBLE * n))]) AS a
    FROM (SELECT max(position) AS n FROM numbered)
), clipped AS (
    SELECT scheme, least(greatest(b, 2), n - 1) AS second_cut, least(greatest(a, 1), second_cut - 1) AS first_cut
    FROM cuts
)
SELECT scheme,
       CASE WHEN position <= first_cut THEN 'train'
            WHEN position <= second_cut THEN 'validation' ELSE 'test' END AS part,
       min(as_of_date) AS first_date, max(as_of_date) AS last_date,
       count(DISTINCT as_of_date)::INT AS date_count, count(*) AS row_count,
       avg(will_purchase_next14d) AS positive_rate
FROM numbered, clipped
GROUP BY ALL
