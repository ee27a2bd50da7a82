-- uses: rebound_scores
WITH points AS (
    SELECT predictor, x, recovery_score AS y
    FROM (SELECT * FROM rebound_scores WHERE COLUMNS('_ratio$|_share$|_score$') IS NOT NULL)
    UNPIVOT (x FOR predictor IN (old_age_dependency_ratio, manufacturing_share, healthcare_share))
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY predictor ORDER BY x) + count(*) OVER (PARTITION BY predictor, x) / 2
               AS x_rank,
           rank() OVER (PARTITION BY predictor ORDER BY y) + count(*) OVER (PARTITION BY predictor, y) / 2
               AS y_rank
    FROM points
)
SELECT predictor, count(x) AS n_regions,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
FROM (SELECT unnest(['old_age_dependency_ratio', 'manufacturing_share', 'healthcare_share']) AS predictor)
LEFT JOIN ranked USING (predictor)
GROUP BY predictor
