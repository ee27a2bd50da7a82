-- uses: recovery_scores
SELECT 'stg_total_employment' AS relation_name, 'staging' AS layer, 'view' AS kind,
       count(*) AS n_rows, 3 AS n_columns
FROM stage_total
UNION ALL SELECT 'stg_sector_employment', 'staging', 'view', count(*), 4 FROM stage_sector
UNION ALL SELECT 'stg_age_demographics', 'staging', 'view', count(*), 5 FROM stage_age
UNION ALL SELECT 'int_labour_joined', 'intermediate', 'view', count(*), 11 FROM labour_panel
UNION ALL SELECT 'transformed_labour', 'marts', 'table', count(*), 11 FROM labour_panel
UNION ALL SELECT 'recovery_scores', 'marts', 'table', count(*), 9 FROM recovery_scores
