-- uses: unique_script_panel
SELECT region,
       baseline.total_employed AS employed_2019,
       shock.total_employed AS employed_2020,
       recovery.total_employed AS employed_2023,
       baseline.old_age_dependency_ratio, baseline.manufacturing_share, baseline.healthcare_share,
       ((employed_2020 - employed_2019) / nullif(employed_2019, 0) * 100 * 100)::BIGINT / 100 AS shock_magnitude,
       ((employed_2023 - employed_2020) / nullif(employed_2019, 0) * 100 * 100)::BIGINT / 100 AS recovery_score
FROM unique_script_panel baseline
JOIN unique_script_panel shock USING (region)
JOIN unique_script_panel recovery USING (region)
WHERE baseline.year = 2019 AND shock.year = 2020 AND recovery.year = 2023
