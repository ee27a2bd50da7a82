-- uses: unique_panel
SELECT scope_name, country_code, year, n_regions, total_employed, manufacturing_employed, healthcare_employed,
       (manufacturing_employed::HUGEINT * 20000 + sign(manufacturing_employed) * abs(total_employed))
           // nullif(total_employed::HUGEINT * 2, 0) / 100 AS manufacturing_share,
       (healthcare_employed::HUGEINT * 20000 + sign(healthcare_employed) * abs(total_employed))
           // nullif(total_employed::HUGEINT * 2, 0) / 100 AS healthcare_share,
       pop_under_15, pop_working_age, pop_over_65,
       (pop_over_65::HUGEINT * 20000 + sign(pop_over_65) * abs(pop_working_age))
           // nullif(pop_working_age::HUGEINT * 2, 0) / 100 AS old_age_dependency_ratio
FROM (
    SELECT if(grouping(country_code) = 1, 'all', 'country') AS scope_name, country_code, year,
           count(*) AS n_regions, sum(COLUMNS('_employed$|^pop_'))::BIGINT
    FROM unique_panel
    LEFT JOIN known_regions USING (region)
    WHERE COLUMNS('_employed$|^pop_') IS NOT NULL
    GROUP BY year, ROLLUP (country_code)
)
