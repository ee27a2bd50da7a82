-- uses: panel_faults
WITH rules AS (
    SELECT 'not_null' AS check_name,
           unnest(['year', 'region', 'total_employed', 'manufacturing_employed', 'healthcare_employed',
                   'manufacturing_share', 'healthcare_share', 'pop_under_15', 'pop_working_age', 'pop_over_65',
                   'old_age_dependency_ratio']) AS subject
    UNION ALL SELECT 'positive', unnest(['total_employed', 'manufacturing_employed', 'healthcare_employed'])
    UNION ALL SELECT 'in_range', unnest(['manufacturing_share', 'healthcare_share', 'old_age_dependency_ratio'])
    UNION ALL SELECT 'within_total', unnest(['manufacturing_employed', 'healthcare_employed'])
)
SELECT *, violations = 0 AS passed
FROM (
    SELECT check_name, subject, count(fault) AS violations
    FROM rules
    LEFT JOIN (SELECT unnest(faults) AS fault FROM panel_faults) ON fault = check_name || ' ' || subject
    GROUP BY check_name, subject
    UNION ALL
    SELECT 'row_count', 'panel', (count(*) <> (SELECT 13 * count(*) FROM known_regions))::BIGINT
    FROM labour_panel
    UNION ALL
    SELECT 'known_region', 'region', count(DISTINCT region)
    FROM labour_panel ANTI JOIN known_regions USING (region)
    UNION ALL
    SELECT 'year_coverage', 'year', 13 - count(DISTINCT year) FROM labour_panel
)
