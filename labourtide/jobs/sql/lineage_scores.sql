-- uses: labour_panel, region_lineage
SELECT coalesce(label, lineage) AS region, employed_2019, employed_2020, employed_2023,
       (2 * dependency + sign(dependency) * n_dependency) // (2 * n_dependency) / 100
           AS old_age_dependency_ratio,
       (2 * manufacturing + sign(manufacturing) * n_manufacturing) // (2 * n_manufacturing) / 100
           AS manufacturing_share,
       (2 * healthcare + sign(healthcare) * n_healthcare) // (2 * n_healthcare) / 100 AS healthcare_share,
       (fall::HUGEINT * 20000 + sign(fall) * abs(employed_2019))
           // nullif(employed_2019::HUGEINT * 2, 0) / 100 AS shock_magnitude,
       (gain::HUGEINT * 20000 + sign(gain) * abs(employed_2019))
           // nullif(employed_2019::HUGEINT * 2, 0) / 100 AS recovery_score,
       lineage
FROM (
    SELECT region AS lineage,
           max(total_employed) FILTER (year = 2019) AS employed_2019,
           max(total_employed) FILTER (year = 2020) AS employed_2020,
           max(total_employed) FILTER (year = 2023) AS employed_2023,
           employed_2020::HUGEINT - employed_2019 AS fall,
           employed_2023::HUGEINT - employed_2019 AS gain,
           sum(round(old_age_dependency_ratio * 100)::HUGEINT) AS dependency,
           sum(round(manufacturing_share * 100)::HUGEINT) AS manufacturing,
           sum(round(healthcare_share * 100)::HUGEINT) AS healthcare,
           count(old_age_dependency_ratio) AS n_dependency,
           count(manufacturing_share) AS n_manufacturing,
           count(healthcare_share) AS n_healthcare
    FROM (
        SELECT * REPLACE (coalesce(lineage, region) AS region)
        FROM labour_panel LEFT JOIN region_lineage USING (region)
    )
    GROUP BY region
)
LEFT JOIN (
    SELECT lineage, region AS label
    FROM region_lineage
    LEFT JOIN (SELECT region, max(year) AS last_year FROM labour_panel GROUP BY region) USING (region)
    LEFT JOIN known_regions USING (region)
    QUALIFY region_code IS NOT NULL
        OR row_number() OVER (PARTITION BY lineage ORDER BY region_code IS NULL, last_year DESC NULLS LAST, region) = 1
) USING (lineage)
