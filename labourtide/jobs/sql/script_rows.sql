-- Every raw row as the manual transformation reads it.
-- uses: raw_rows
SELECT feed, label, year,
       regexp_replace(regexp_extract(region_label, '^[^<]*'),
                      '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS region,
       try_cast(trunc(thousands * 1000) AS BIGINT) AS persons,
       CASE WHEN feed = 'total' THEN 'total'
            WHEN feed = 'sector' AND contains(upper(label), 'MANUFACTURING') THEN 'manufacturing'
            WHEN feed = 'sector' AND contains(upper(label), 'HEALTH') THEN 'healthcare'
            WHEN feed = 'sector' THEN 'other'
            WHEN contains(lower(label), 'under 15') THEN 'under_15'
            WHEN contains(label, '65') THEN 'over_65'
            ELSE 'working_age' END AS category
FROM raw_rows
