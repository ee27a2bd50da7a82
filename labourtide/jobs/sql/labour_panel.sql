-- Percentages are rounded in integers, since DuckDB would divide decimals as doubles.
-- uses: stage_total, stage_sector, stage_age
SELECT year, region, total_employed, manufacturing_employed, healthcare_employed,
       (manufacturing_employed::HUGEINT * 20000 + sign(manufacturing_employed) * abs(total_employed))
           // nullif(total_employed::HUGEINT * 2, 0) / 100 AS manufacturing_share,
       (healthcare_employed::HUGEINT * 20000 + sign(healthcare_employed) * abs(total_employed))
           // nullif(total_employed::HUGEINT * 2, 0) / 100 AS healthcare_share,
       pop_under_15, pop_working_age, pop_over_65,
       (pop_over_65::HUGEINT * 20000 + sign(pop_over_65) * abs(pop_working_age))
           // nullif(pop_working_age::HUGEINT * 2, 0) / 100 AS old_age_dependency_ratio
FROM stage_total
JOIN stage_sector USING (year, region)
JOIN stage_age USING (year, region)
