-- uses: straight_lines, unique_panel
WITH cases AS (
    SELECT cutoff_year, year - cutoff_year AS horizon, total_employed AS actual,
           abs(mean_y + slope * (year - mean_year) - total_employed) AS miss,
           1.959964 * sqrt(noise * (1 + 1 / n + (year - mean_year) ** 2 / spread)) AS margin
    FROM straight_lines
    JOIN unique_panel USING (region)
    WHERE total_employed > 0
)
SELECT cutoff_year::INTEGER AS cutoff_year, horizon::INTEGER AS horizon, count(actual) AS n_cases,
       avg(miss) AS mae, avg(100 * miss / actual) AS mape, avg((miss <= margin + 0.5)::INTEGER) AS coverage
FROM (SELECT cutoff_year, unnest([1, 2, 3]) AS horizon FROM range(2018, 2023) AS cutoffs(cutoff_year))
LEFT JOIN cases USING (cutoff_year, horizon)
GROUP BY cutoff_year, horizon
