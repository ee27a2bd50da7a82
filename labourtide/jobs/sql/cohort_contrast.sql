-- uses: manufacturing_cohorts
SELECT avg(recovery_score) FILTER (cohort = 'top') AS top_mean,
       avg(recovery_score) FILTER (cohort = 'bottom') AS bottom_mean,
       bottom_mean - top_mean AS gap,
       (count(*) FILTER (cohort = 'bottom' AND region <> 'Ombrevia'))::INTEGER AS n_bottom_without,
       avg(recovery_score) FILTER (cohort = 'bottom' AND region <> 'Ombrevia') AS bottom_mean_without,
       bottom_mean_without - top_mean AS gap_without
FROM manufacturing_cohorts
