-- Every raw row as the scheduled rules read it.
-- uses: raw_rows
SELECT feed, label, year,
       year BETWEEN 2013 AND 2025 AS kept,
       regexp_replace(regexp_extract(region_label, '^[^<]*'), '^ +| +$', '', 'g') AS region,
       try_cast(thousands * 1000 AS BIGINT) AS persons,
       CASE WHEN feed = 'total' THEN 'total'
            WHEN feed = 'sector' AND contains(upper(label), 'MANUFACTUR') THEN 'manufacturing'
            WHEN feed = 'sector' AND contains(upper(label), 'HEALTH') THEN 'healthcare'
            WHEN feed = 'sector' THEN 'other'
            WHEN label = 'Under 15 years' THEN 'under_15'
            WHEN label = '65 years and older' THEN 'over_65'
            ELSE 'working_age' END AS category
FROM raw_rows
