-- uses: recovery_lookups
SELECT request_id, requested_at, region_name, status_code, region, shock_magnitude, recovery_score
FROM recovery_lookups
JOIN (SELECT request_id, requested_at FROM region_requests) USING (request_id)
