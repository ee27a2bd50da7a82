-- uses: script_rows
SELECT year, region,
       TRY_CAST(sum(persons) FILTER (category = 'manufacturing') AS BIGINT) AS manufacturing_employed,
       TRY_CAST(sum(persons) FILTER (category = 'healthcare') AS BIGINT) AS healthcare_employed,
       TRY_CAST(sum(persons) FILTER (category = 'other') AS BIGINT) AS other_employed
FROM script_rows
WHERE feed = 'sector' AND year IS NOT NULL AND region IS NOT NULL
GROUP BY year, region
