-- uses: distinct_revisions, stage_sector
SELECT revision_id, year, region, total_employed,
       CASE WHEN year IS NULL OR region IS NULL THEN 'bad_key'
            WHEN region_code IS NULL THEN 'unknown_region'
            WHEN coalesce(total_employed, 0) <= 0 THEN 'not_positive'
            WHEN manufacturing_employed > total_employed OR healthcare_employed > total_employed
            THEN 'below_sector' END AS reason
FROM distinct_revisions
LEFT JOIN known_regions USING (region)
LEFT JOIN stage_sector USING (year, region)
WHERE NOT withdrawn AND reason IS NOT NULL
