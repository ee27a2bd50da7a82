-- uses: rebound_scores
WITH ranked AS (
    SELECT row_number() OVER (ORDER BY manufacturing_share DESC, region) AS overall, count(*) OVER () AS n,
           region, manufacturing_share, healthcare_share, recovery_score
    FROM rebound_scores
    WHERE manufacturing_share IS NOT NULL
)
SELECT 'top' AS cohort, overall::INTEGER AS place, * EXCLUDE (overall, n) FROM ranked WHERE overall <= 3
UNION ALL
SELECT 'bottom', (overall - greatest(n - 3, 0))::INTEGER, * EXCLUDE (overall, n) FROM ranked WHERE overall > n - 3
