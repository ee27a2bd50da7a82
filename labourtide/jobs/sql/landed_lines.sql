-- The data lines of all releases, with year, region and persons.
-- uses: delivered_lines
SELECT *,
       try_cast(year_text AS INTEGER) AS year,
       regexp_replace(regexp_extract(region_label, '^[^<]*'), '^ +| +$', '', 'g') AS region,
       try_cast(thousands * 1000 AS BIGINT) AS persons
FROM delivered_lines
WHERE kind = 'export' AND line_no > 10 AND regexp_full_match(year_text, '201[3-9]|202[0-5]')
