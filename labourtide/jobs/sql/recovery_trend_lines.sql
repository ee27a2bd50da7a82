-- uses: recovery_lines
SELECT predictor, step_no::INTEGER AS step_no, low + step_no * (high - low) / 99 AS x, intercept + slope * x AS y
FROM (SELECT *, unnest(range(100)) AS step_no FROM recovery_lines WHERE slope IS NOT NULL)
