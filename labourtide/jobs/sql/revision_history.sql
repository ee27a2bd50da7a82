-- uses: distinct_revisions
SELECT revision_id, year, region, row_number() OVER versions AS version_no, total_employed, withdrawn,
       published_at AS valid_from, lead(published_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM distinct_revisions
WHERE year IS NOT NULL AND region IS NOT NULL
WINDOW versions AS (PARTITION BY year, region ORDER BY published_at, revision_id)
