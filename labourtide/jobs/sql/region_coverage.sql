-- uses: labour_panel
SELECT region,
       CASE WHEN count(year) = 0 THEN 'absent' WHEN count(region_code) = 0 THEN 'unknown' ELSE 'listed' END
           AS standing,
       min(year) AS first_year, max(year) AS last_year, count(DISTINCT year)::INTEGER AS n_years,
       coalesce(array_to_string(
           [wanted FOR wanted IN range(2013, 2026) IF NOT list_contains(list(year), wanted)], ','), '')
           AS missing_years
FROM labour_panel
FULL JOIN known_regions USING (region)
GROUP BY region
