-- uses: rebound_scores, share_medians
SELECT *,
       CASE WHEN manufacturing_share > manufacturing_median
            THEN if(healthcare_share > healthcare_median, 'both', 'manufacturing-heavy')
            ELSE if(healthcare_share > healthcare_median, 'healthcare-heavy', 'neither') END AS sector_type
FROM (
    SELECT region, manufacturing_share, healthcare_share, recovery_score,
           (SELECT manufacturing_median FROM share_medians) AS manufacturing_median,
           (SELECT healthcare_median FROM share_medians) AS healthcare_median
    FROM rebound_scores
)
