-- uses: recovery_scores
SELECT row_number() OVER (ORDER BY recovery_score DESC NULLS FIRST, region) AS place,
       region, recovery_score, shock_magnitude, old_age_dependency_ratio, manufacturing_share, healthcare_share
FROM recovery_scores
