-- uses: unique_panel
SELECT * EXCLUDE (fall, gain),
       (fall::HUGEINT * 20000 + sign(fall) * abs(employed_2019))
           // nullif(employed_2019::HUGEINT * 2, 0) / 100 AS shock_magnitude,
       (gain::HUGEINT * 20000 + sign(gain) * abs(employed_2019))
           // nullif(employed_2019::HUGEINT * 2, 0) / 100 AS recovery_score
FROM (
    SELECT region,
           baseline.total_employed AS employed_2019,
           shock.total_employed AS employed_2020,
           recovery.total_employed AS employed_2023,
           baseline.old_age_dependency_ratio, baseline.manufacturing_share, baseline.healthcare_share,
           employed_2020::HUGEINT - employed_2019 AS fall,
           employed_2023::HUGEINT - employed_2020 AS gain
    FROM unique_panel baseline
    JOIN unique_panel shock USING (region)
    JOIN unique_panel recovery USING (region)
    WHERE baseline.year = 2019 AND shock.year = 2020 AND recovery.year = 2023
)
