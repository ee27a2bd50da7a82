-- Each panel row with the list of the row rules that it breaks, as 'rule column'.
-- uses: labour_panel
SELECT *, list_filter([
    CASE WHEN year IS NULL THEN 'not_null year' END,
    CASE WHEN region IS NULL THEN 'not_null region' END,
    CASE WHEN total_employed IS NULL THEN 'not_null total_employed' END,
    CASE WHEN manufacturing_employed IS NULL THEN 'not_null manufacturing_employed' END,
    CASE WHEN healthcare_employed IS NULL THEN 'not_null healthcare_employed' END,
    CASE WHEN manufacturing_share IS NULL THEN 'not_null manufacturing_share' END,
    CASE WHEN healthcare_share IS NULL THEN 'not_null healthcare_share' END,
    CASE WHEN pop_under_15 IS NULL THEN 'not_null pop_under_15' END,
    CASE WHEN pop_working_age IS NULL THEN 'not_null pop_working_age' END,
    CASE WHEN pop_over_65 IS NULL THEN 'not_null pop_over_65' END,
    CASE WHEN old_age_dependency_ratio IS NULL THEN 'not_null old_age_dependency_ratio' END,
    if(total_employed > 0, NULL, 'positive total_employed'),
    if(manufacturing_employed > 0, NULL, 'positive manufacturing_employed'),
    if(healthcare_employed > 0, NULL, 'positive healthcare_employed'),
    if(manufacturing_share BETWEEN 0 AND 100, NULL, 'in_range manufacturing_share'),
    if(healthcare_share BETWEEN 0 AND 100, NULL, 'in_range healthcare_share'),
    if(old_age_dependency_ratio BETWEEN 20 AND 60, NULL, 'in_range old_age_dependency_ratio'),
    if(manufacturing_employed <= total_employed, NULL, 'within_total manufacturing_employed'),
    if(healthcare_employed <= total_employed, NULL, 'within_total healthcare_employed')
], lambda fault: fault IS NOT NULL) AS faults
FROM labour_panel
