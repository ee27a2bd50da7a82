WITH RECURSIVE labels AS (
    SELECT DISTINCT regexp_replace(regexp_extract(region_label, '^[^<]*'), '^ +| +$', '', 'g') AS region,
           nullif(regexp_extract(region_label, '<([^>]*)>', 1), '') AS code
    FROM raw_total_employment
    WHERE region <> ''
), reached AS (
    SELECT region, region AS relative FROM labels
    UNION
    SELECT reached.region, other.region
    FROM reached
    JOIN labels own ON own.region = reached.relative
    JOIN labels other ON other.code = own.code
), members AS (
    SELECT region, min(relative) AS lineage FROM reached GROUP BY region
)
SELECT region, lineage, n_names, n_codes
FROM members
JOIN (
    SELECT lineage, count(DISTINCT region) AS n_names, count(DISTINCT code) AS n_codes
    FROM members JOIN labels USING (region)
    GROUP BY lineage
) USING (lineage)
