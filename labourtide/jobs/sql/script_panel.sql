-- uses: script_rows, sector_class_pivot
SELECT year, region, total_employed, manufacturing_employed, healthcare_employed,
       (manufacturing_employed / nullif(total_employed, 0) * 100 * 100)::BIGINT / 100 AS manufacturing_share,
       (healthcare_employed / nullif(total_employed, 0) * 100 * 100)::BIGINT / 100 AS healthcare_share,
       pop_under_15, pop_working_age, pop_over_65,
       (pop_over_65 / nullif(pop_working_age, 0) * 100 * 100)::BIGINT / 100 AS old_age_dependency_ratio
FROM (SELECT year, region, persons AS total_employed FROM script_rows WHERE feed = 'total')
JOIN sector_class_pivot USING (year, region)
JOIN (
    SELECT year, region,
           (sum(persons) FILTER (category = 'under_15'))::BIGINT AS pop_under_15,
           (sum(persons) FILTER (category = 'working_age'))::BIGINT AS pop_working_age,
           (sum(persons) FILTER (category = 'over_65'))::BIGINT AS pop_over_65
    FROM script_rows
    WHERE feed = 'age'
    GROUP BY year, region
) USING (year, region)
