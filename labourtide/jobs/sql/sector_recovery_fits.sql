-- uses: recovery_lines
SELECT predictor, n_regions, slope, intercept FROM recovery_lines WHERE predictor LIKE '%share'
