-- uses: unique_panel
WITH sectors AS (
    SELECT region, year, unnest(['manufacturing', 'healthcare', 'rest']) AS sector,
           unnest([manufacturing_employed, healthcare_employed,
                   total_employed - manufacturing_employed - healthcare_employed]) AS employed
    FROM unique_panel
    WHERE COLUMNS('_employed$') IS NOT NULL
), rates AS (
    SELECT region, was.employed AS baseline, now.employed - was.employed AS gain,
           coalesce(sum(now.employed) OVER () / nullif(sum(was.employed) OVER (), 0) - 1, 0) AS overall_rate,
           coalesce(sum(now.employed) OVER alike / nullif(sum(was.employed) OVER alike, 0) - 1, 0) AS sector_rate
    FROM sectors was
    JOIN sectors now USING (region, sector)
    WHERE was.year = 2019 AND now.year = 2023
    WINDOW alike AS (PARTITION BY sector)
)
SELECT region, sum(gain)::BIGINT AS change,
       sum(baseline * overall_rate) AS overall_effect,
       sum(baseline * (sector_rate - overall_rate)) AS mix_effect,
       sum(gain - baseline * sector_rate) AS own_effect
FROM rates
GROUP BY region
