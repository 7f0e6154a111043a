-- uses: judged_scores
WITH flags AS (
    SELECT model_name, true_days, pct::INT AS threshold_percent,
           [i FOR i IN range(1, 15) IF day_scores[i] >= pct / 100] AS flagged
    FROM judged_scores, range(5, 54, 2) r(pct)
), matched AS (
    SELECT *, len(true_days) AS t, len(flagged) AS p, t - len(list_reduce(
        list_prepend(true_days, [[d] FOR d IN flagged]),
        lambda free, day: [x FOR x IN free
                           IF x IS DISTINCT FROM list_min([y FOR y IN free IF abs(y - day[1]) <= 1])])) AS m
    FROM flags
)
SELECT *, row_number() OVER (PARTITION BY model_name
                             ORDER BY round(tolerant_jaccard, 9) DESC, threshold_percent) = 1 AS is_best
FROM (SELECT model_name, threshold_percent, avg(if(t + p = 0, 1, m / (t + p - m))) AS tolerant_jaccard,
             sum(p)::BIGINT AS flagged_days
      FROM matched
      GROUP BY ALL)
