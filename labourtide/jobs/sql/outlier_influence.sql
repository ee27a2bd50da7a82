-- uses: rebound_scores
SELECT region,
       if(min(x) OVER () < max(x) OVER (), regr_slope(y, x) OVER (), NULL) AS slope_all,
       if(min(x) OVER rest < max(x) OVER rest, regr_slope(y, x) OVER rest, NULL) AS slope_without,
       if(min(x) OVER rest < max(x) OVER rest, regr_intercept(y, x) OVER rest, NULL) AS intercept_without,
       avg(y) OVER rest AS mean_recovery_without
FROM (SELECT region, old_age_dependency_ratio AS x, recovery_score AS y FROM rebound_scores)
WHERE x IS NOT NULL AND y IS NOT NULL
WINDOW rest AS (ORDER BY region ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
