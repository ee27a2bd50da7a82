-- uses: unique_panel
SELECT region, target_year AS year,
       working + working_slope * (target_year - mean_year) AS projected_working_age,
       older + older_slope * (target_year - mean_year) AS projected_over_65,
       if(projected_working_age >= 1, 100 * projected_over_65 / projected_working_age, NULL)
           AS projected_dependency
FROM (
    SELECT region, avg(year) AS mean_year,
           avg(pop_working_age) AS working, regr_slope(pop_working_age, year) AS working_slope,
           avg(pop_over_65) AS older, regr_slope(pop_over_65, year) AS older_slope,
           (SELECT max(year) FROM unique_panel) + unnest([1, 2, 3]) AS target_year
    FROM unique_panel
    WHERE pop_working_age IS NOT NULL AND pop_over_65 IS NOT NULL
    GROUP BY region
    HAVING count(*) >= 2
)
