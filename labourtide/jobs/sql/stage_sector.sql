-- uses: scheduled_rows
SELECT year, region,
       TRY_CAST(sum(persons) FILTER (category = 'manufacturing') AS BIGINT) AS manufacturing_employed,
       TRY_CAST(sum(persons) FILTER (category = 'healthcare') AS BIGINT) AS healthcare_employed
FROM scheduled_rows
WHERE feed = 'sector' AND kept
GROUP BY year, region
