-- uses: recovery_lines, share_medians, cohort_contrast
WITH lines AS (
    SELECT regexp_extract(predictor, 'dependency|manufacturing|healthcare') AS subject, * FROM recovery_lines
)
SELECT 'n_regions' AS finding, count(*)::DOUBLE AS figure FROM rebound_scores
UNION ALL SELECT subject || '_slope', slope FROM lines
UNION ALL SELECT subject || '_intercept', intercept FROM lines
UNION ALL
SELECT finding, figure
FROM share_medians UNPIVOT INCLUDE NULLS (figure FOR finding IN (manufacturing_median, healthcare_median))
UNION ALL
SELECT finding, figure
FROM cohort_contrast UNPIVOT INCLUDE NULLS (figure FOR finding IN (top_mean, bottom_mean, gap, gap_without))
