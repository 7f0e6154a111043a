-- uses: judged_scores, top_k_order_days
WITH flags AS (
    SELECT model_name, true_days, [i FOR i IN range(1, 15) IF predicted_days[i] = 1] AS flagged,
           len(list_intersect(true_days, flagged)) AS exact
    FROM judged_scores JOIN top_k_order_days USING (customer_id, as_of_date, model_name)
), matched AS (
    SELECT *, len(true_days) AS t, len(flagged) AS p, t - len(list_reduce(
        list_prepend(true_days, [[d] FOR d IN flagged]),
        lambda free, day: [x FOR x IN free
                           IF x IS DISTINCT FROM list_min([y FOR y IN free IF abs(y - day[1]) <= 1])])) AS m
    FROM flags
)
SELECT model_name, count(*) AS case_count, avg(if(t + p = 0, 1, m / (t + p - m))) AS tolerant_jaccard,
       avg(if(t + p = 0, 0, exact / (t + p - exact))) AS strict_jaccard,
       avg(exact / nullif(t + p - exact, 0)) AS strict_jaccard_nonempty,
       2 * sum(exact) / greatest(sum(t + p), 1) AS micro_f1, avg((t + p - 2 * exact) / 14) AS hamming_loss,
       avg(abs(p - t)) AS count_error
FROM matched
GROUP BY ALL
