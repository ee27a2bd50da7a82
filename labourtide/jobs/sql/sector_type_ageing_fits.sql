-- uses: sector_median_split
SELECT sector_type, count(*) AS n_regions, avg(x) AS mean_dependency, avg(recovery_score) AS mean_recovery,
       if(count(DISTINCT x) > 1, regr_slope(recovery_score, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(recovery_score, x), NULL) AS intercept
FROM sector_median_split
JOIN (SELECT region, old_age_dependency_ratio AS x FROM rebound_scores) USING (region)
WHERE x IS NOT NULL AND recovery_score IS NOT NULL
GROUP BY sector_type
