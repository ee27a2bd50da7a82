-- uses: stage_total, revision_history
SELECT year, region, total_employed, revision_id FROM revision_history WHERE is_current AND NOT withdrawn
UNION ALL
SELECT year, region, max(total_employed), NULL
FROM stage_total ANTI JOIN revision_history USING (year, region)
WHERE region IS NOT NULL
GROUP BY year, region
