-- Each region's least-squares line through its observations up to each cutoff year.
-- uses: labour_panel
WITH observations AS (
    SELECT region, year, total_employed::DOUBLE AS y, unnest(range(greatest(year, 2018), 2026)) AS cutoff_year
    FROM labour_panel
    WHERE total_employed IS NOT NULL
), lines AS (
    SELECT region, cutoff_year, count(*) AS n, avg(year) AS mean_year, avg(y) AS mean_y,
           regr_slope(y, year) AS slope, regr_sxx(y, year) AS spread
    FROM observations
    GROUP BY region, cutoff_year
    HAVING min(year) < max(year)
)
SELECT region, cutoff_year, n, mean_year, mean_y, slope, spread,
       if(n = 2, 0, sum((y - mean_y - slope * (year - mean_year)) ** 2) / (n - 2)) AS noise
FROM lines
JOIN observations USING (region, cutoff_year)
GROUP BY region, cutoff_year, n, mean_year, mean_y, slope, spread
