-- uses: scheduled_rows
SELECT year, region,
       TRY_CAST(sum(persons) FILTER (category = 'under_15') AS BIGINT) AS pop_under_15,
       TRY_CAST(sum(persons) FILTER (category = 'working_age') AS BIGINT) AS pop_working_age,
       TRY_CAST(sum(persons) FILTER (category = 'over_65') AS BIGINT) AS pop_over_65
FROM scheduled_rows
WHERE feed = 'age' AND kept
GROUP BY year, region
