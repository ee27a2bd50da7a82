-- uses: recovery_scores, rebound_scores
SELECT *,
       rank() OVER (ORDER BY level_score DESC) AS level_rank,
       rank() OVER (ORDER BY rebound_score DESC) AS rebound_rank,
       (level_score > 0) <> (rebound_score > 0) AS flipped
FROM (SELECT region, recovery_score AS level_score FROM recovery_scores)
JOIN (SELECT region, recovery_score AS rebound_score FROM rebound_scores) USING (region)
WHERE level_score IS NOT NULL AND rebound_score IS NOT NULL
