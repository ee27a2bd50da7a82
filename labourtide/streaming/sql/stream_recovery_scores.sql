-- uses: rescore_after_revisions
SELECT region, employed_2019, employed_2020, employed_2023, shock_magnitude, recovery_score
FROM rescore_after_revisions
