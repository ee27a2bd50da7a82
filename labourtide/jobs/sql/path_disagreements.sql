-- uses: unique_panel, unique_script_panel
WITH scheduled AS (
    SELECT *
    FROM (SELECT year, region, COLUMNS(* EXCLUDE (year, region, n_copies))::DOUBLE FROM unique_panel)
    UNPIVOT INCLUDE NULLS (scheduled_value FOR measure IN (COLUMNS(* EXCLUDE (year, region))))
), script AS (
    SELECT *
    FROM (SELECT year, region, COLUMNS(* EXCLUDE (year, region))::DOUBLE FROM unique_script_panel)
    UNPIVOT INCLUDE NULLS (script_value FOR measure IN (COLUMNS(* EXCLUDE (year, region))))
)
SELECT year, region, measure, scheduled_value, script_value
FROM scheduled JOIN script USING (year, region, measure)
WHERE scheduled_value IS DISTINCT FROM script_value
UNION ALL
SELECT year, region, 'only_scheduled', NULL, NULL
FROM unique_panel ANTI JOIN unique_script_panel USING (year, region)
UNION ALL
SELECT year, region, 'only_script', NULL, NULL
FROM unique_script_panel ANTI JOIN unique_panel USING (year, region)
