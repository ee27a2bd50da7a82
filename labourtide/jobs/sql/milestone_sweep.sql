-- uses: unique_panel
SELECT region, baseline_year,
       (fall::HUGEINT * 20000 + sign(fall) * abs(base))
           // nullif(base::HUGEINT * 2, 0) / 100 AS shock_magnitude,
       (gain::HUGEINT * 20000 + sign(gain) * abs(base))
           // nullif(base::HUGEINT * 2, 0) / 100 AS recovery_score
FROM (
    SELECT baseline.region, baseline.year AS baseline_year, baseline.total_employed AS base,
           shock.total_employed::HUGEINT - base AS fall, recovery.total_employed::HUGEINT - base AS gain
    FROM unique_panel baseline
    LEFT JOIN unique_panel shock ON shock.region = baseline.region AND shock.year = baseline.year + 1
    LEFT JOIN unique_panel recovery ON recovery.region = baseline.region AND recovery.year = baseline.year + 4
    WHERE baseline.year <= 2021
)
