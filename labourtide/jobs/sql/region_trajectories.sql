-- uses: labour_panel
SELECT region, count(*) AS n_points,
       list(year ORDER BY year) AS years,
       list(total_employed ORDER BY year, total_employed DESC NULLS LAST) AS employed,
       list(old_age_dependency_ratio ORDER BY year) AS dependency
FROM labour_panel
GROUP BY region
