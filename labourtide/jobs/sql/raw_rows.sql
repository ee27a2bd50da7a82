-- The rows of the three raw tables in one layout, with the year where it is an integer.
SELECT *,
       CASE WHEN regexp_full_match(year_text, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*')
            THEN try_cast(regexp_extract(year_text, '[+-]?[0-9]+') AS INTEGER) END AS year
FROM (
    SELECT 'total' AS feed, year_text, region_label, NULL::VARCHAR AS label, thousands FROM raw_total_employment
    UNION ALL
    SELECT 'sector', year_text, region_label, sector_label, thousands FROM raw_sector_employment
    UNION ALL
    SELECT 'age', year_text, region_label, age_label, thousands FROM raw_age_demographics
)
