-- uses: labour_panel
SELECT measure, count(figure) AS n_values, avg(figure) AS mean_value, stddev_samp(figure) AS std_dev,
       min(figure) AS min_value, quantile_cont(figure, 0.25) AS q25, quantile_cont(figure, 0.5) AS q50,
       quantile_cont(figure, 0.75) AS q75, max(figure) AS max_value
FROM (
    -- The added row of nulls keeps every measure in the result when the panel is empty.
    SELECT COLUMNS(* EXCLUDE (year, region))::DOUBLE
    FROM (SELECT * FROM labour_panel UNION ALL BY NAME SELECT NULL::INTEGER AS year)
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
GROUP BY measure
