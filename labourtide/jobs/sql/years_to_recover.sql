-- uses: unique_panel
WITH series AS (
    SELECT region, year, total_employed,
           max(total_employed) FILTER (year = 2019) OVER (PARTITION BY region) AS baseline,
           max(total_employed) FILTER (year = 2020) OVER (PARTITION BY region) AS shock
    FROM unique_panel
    WHERE total_employed IS NOT NULL
), hit AS (
    SELECT *,
           min(year) FILTER (year > 2020 AND total_employed >= baseline) OVER (PARTITION BY region)
               AS recovered_year
    FROM series
    WHERE baseline > 0 AND shock < baseline
)
SELECT region, if(recovered_year IS NULL, 'not_recovered', 'recovered') AS outcome,
       year AS trough_year, total_employed AS trough_employed, recovered_year,
       recovered_year - 2020 AS years_needed
FROM hit
WHERE year >= 2020 AND (recovered_year IS NULL OR year < recovered_year)
QUALIFY row_number() OVER (PARTITION BY region ORDER BY total_employed, year) = 1
UNION ALL
SELECT region, 'not_hit', NULL, NULL, NULL, NULL
FROM series
WHERE year = 2020 AND baseline > 0 AND shock >= baseline
