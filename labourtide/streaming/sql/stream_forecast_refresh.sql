-- uses: merge_revisions
WITH lines AS (
    SELECT region, count(*) AS n, avg(year) AS mean_year, avg(total_employed) AS mean_y,
           regr_slope(total_employed, year) AS slope, regr_sxx(total_employed, year) AS spread
    FROM merge_revisions
    WHERE total_employed IS NOT NULL
    GROUP BY region
    HAVING count(*) >= 2
), errors AS (
    SELECT region, sum((total_employed - mean_y - slope * (year - mean_year)) ** 2) AS squares
    FROM merge_revisions JOIN lines USING (region)
    GROUP BY region
), predictions AS (
    SELECT region, year, n::INTEGER AS n_observations, mean_y + slope * (year - mean_year) AS yhat,
           1.959964 * sqrt(if(n = 2, 0, squares / (n - 2)) * (1 + 1 / n + (year - mean_year) ** 2 / spread))
               AS margin
    FROM (SELECT *, unnest([2026, 2027, 2028]) AS year FROM lines JOIN errors USING (region))
)
SELECT * EXCLUDE (margin), yhat - margin AS yhat_lower, yhat + margin AS yhat_upper FROM predictions
