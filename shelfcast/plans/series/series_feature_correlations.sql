-- uses: series_features, series_baselines
WITH wide AS (
    SELECT actual_quantity AS y, f.* EXCLUDE (warehouse_id, item_name, as_of_date, weekday)
    FROM series_features f JOIN series_baselines USING (warehouse_id, item_name, as_of_date)
), correlations AS (
    SELECT feature, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 9) END AS correlation
    FROM wide UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (y))))
    GROUP BY feature
)
SELECT *, (row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature))::INT AS feature_rank
FROM correlations
