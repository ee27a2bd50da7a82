-- uses: rebound_scores
SELECT country_code, count(*) AS n_regions,
       if(count(DISTINCT x) FILTER (y IS NOT NULL) > 1, regr_slope(y, x), NULL) AS slope,
       if(slope IS NULL, NULL, regr_intercept(y, x)) AS intercept,
       avg(y) FILTER (place <= least(n_ranked, 3)) AS top_mean,
       avg(y) FILTER (place BETWEEN n_ranked - 2 AND n_ranked) AS bottom_mean,
       bottom_mean - top_mean AS gap
FROM (
    SELECT country_code, old_age_dependency_ratio AS x, recovery_score AS y,
           row_number() OVER (PARTITION BY country_code ORDER BY manufacturing_share DESC NULLS LAST, region)
               AS place,
           count(manufacturing_share) OVER (PARTITION BY country_code) AS n_ranked
    FROM rebound_scores
    JOIN known_regions USING (region)
)
GROUP BY country_code
