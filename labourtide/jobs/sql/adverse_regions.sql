-- uses: rebound_scores
SELECT region, shock_magnitude, recovery_score,
       coalesce(shock_magnitude < 0, false) AS shock_adverse,
       coalesce(recovery_score <= 0, true) AS recovery_adverse
FROM rebound_scores
