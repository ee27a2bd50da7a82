-- uses: recovery_scores
SELECT request_id, region_name, if(region IS NULL, 404, 200) AS status_code, recovery_scores.*
FROM region_requests
LEFT JOIN recovery_scores ON lower(region) = lower(region_name)
WHERE endpoint = 'recovery'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY region) = 1
