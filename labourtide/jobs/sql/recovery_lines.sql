-- The line of the rebound on each of the three ratios, with the ratio's range.
-- uses: rebound_scores
SELECT predictor, count(x + y) AS n_regions,
       if(count(DISTINCT x) FILTER (y IS NOT NULL) > 1, regr_slope(y, x), NULL) AS slope,
       if(slope IS NULL, NULL, regr_intercept(y, x)) AS intercept,
       min(x) AS low, max(x) AS high
FROM (SELECT unnest(['old_age_dependency_ratio', 'manufacturing_share', 'healthcare_share']) AS predictor)
LEFT JOIN (
    SELECT predictor, x, recovery_score AS y
    FROM rebound_scores
    UNPIVOT (x FOR predictor IN (old_age_dependency_ratio, manufacturing_share, healthcare_share))
) USING (predictor)
GROUP BY predictor
