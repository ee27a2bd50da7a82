-- uses: recovery_lines
SELECT n_regions, slope, intercept FROM recovery_lines WHERE predictor = 'old_age_dependency_ratio'
