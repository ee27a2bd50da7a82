-- uses: merge_revisions, stage_sector, stage_age
WITH hundredths AS (
    SELECT year, region, total_employed,
           (pop_over_65::HUGEINT * 20000 + sign(pop_over_65) * abs(pop_working_age))
               // nullif(pop_working_age::HUGEINT * 2, 0) AS d,
           (manufacturing_employed::HUGEINT * 20000 + sign(manufacturing_employed) * abs(total_employed))
               // nullif(total_employed::HUGEINT * 2, 0) AS m,
           (healthcare_employed::HUGEINT * 20000 + sign(healthcare_employed) * abs(total_employed))
               // nullif(total_employed::HUGEINT * 2, 0) AS h
    FROM merge_revisions
    JOIN stage_sector USING (year, region)
    JOIN stage_age USING (year, region)
), regions AS (
    SELECT region,
           max(total_employed) FILTER (year = 2019) AS employed_2019,
           max(total_employed) FILTER (year = 2020) AS employed_2020,
           max(total_employed) FILTER (year = 2023) AS employed_2023,
           (2 * sum(d) + sign(sum(d)) * count(d)) // (2 * count(d)) / 100 AS old_age_dependency_ratio,
           (2 * sum(m) + sign(sum(m)) * count(m)) // (2 * count(m)) / 100 AS manufacturing_share,
           (2 * sum(h) + sign(sum(h)) * count(h)) // (2 * count(h)) / 100 AS healthcare_share,
           employed_2020::HUGEINT - employed_2019 AS fall,
           employed_2023::HUGEINT - employed_2019 AS gain
    FROM hundredths
    GROUP BY region
)
SELECT * EXCLUDE (fall, gain),
       (fall::HUGEINT * 20000 + sign(fall) * abs(employed_2019))
           // nullif(employed_2019::HUGEINT * 2, 0) / 100 AS shock_magnitude,
       (gain::HUGEINT * 20000 + sign(gain) * abs(employed_2019))
           // nullif(employed_2019::HUGEINT * 2, 0) / 100 AS recovery_score,
       region IN (SELECT region FROM revision_history) AS revised
FROM regions
