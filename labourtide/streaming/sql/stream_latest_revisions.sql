-- uses: revision_history
SELECT year, region, revision_id, valid_from AS published_at, withdrawn, total_employed
FROM revision_history
WHERE is_current
