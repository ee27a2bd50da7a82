-- uses: recovery_scores
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'transformed_labour' AS table_name, column_name, 'not_null' AS test_name, violations
    FROM (SELECT count(*) - count(COLUMNS(['year', 'region', 'total_employed'])) FROM labour_panel)
    UNPIVOT (violations FOR column_name IN (year, region, total_employed))
    UNION ALL
    SELECT 'recovery_scores', column_name, 'not_null', violations
    FROM (SELECT count(*) - count(COLUMNS(['region', 'recovery_score', 'shock_magnitude'])) FROM recovery_scores)
    UNPIVOT (violations FOR column_name IN (region, recovery_score, shock_magnitude))
    UNION ALL
    SELECT 'recovery_scores', 'region', 'unique', count(region)
    FROM (SELECT region FROM recovery_scores GROUP BY region HAVING count(*) > 1)
)
