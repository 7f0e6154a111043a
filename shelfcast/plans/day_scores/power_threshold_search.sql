-- uses: judged_scores
WITH expectations AS (
    SELECT *, [greatest(if(total = 0, 0, s / total) * expected_orders, 0) FOR s IN day_scores] AS expected
    FROM (SELECT *, list_sum(day_scores) AS total FROM judged_scores)
), flags AS (
    SELECT model_name, true_days, tenths::INT AS alpha_tenths, pct::INT AS threshold_percent,
           [i FOR i IN range(1, 15) IF expected[i] ** (tenths / 10) >= pct / 100 - 1e-12] AS flagged
    FROM expectations, range(5, 20, 2) a(tenths), range(10, 86, 5) r(pct)
), matched AS (
    SELECT *, len(true_days) AS t, len(flagged) AS p, t - len(list_reduce(
        list_prepend(true_days, [[d] FOR d IN flagged]),
        lambda free, day: [x FOR x IN free
                           IF x IS DISTINCT FROM list_min([y FOR y IN free IF abs(y - day[1]) <= 1])])) AS m
    FROM flags
)
SELECT *, row_number() OVER (PARTITION BY model_name
                             ORDER BY round(tolerant_jaccard, 9) DESC, alpha_tenths, threshold_percent) = 1
              AS is_best
FROM (SELECT model_name, alpha_tenths, threshold_percent,
             avg(if(t + p = 0, 1, m / (t + p - m))) AS tolerant_jaccard
      FROM matched
      GROUP BY ALL)
