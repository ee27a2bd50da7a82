-- uses: linear_forecast, unique_panel
SELECT region, year, yhat, yhat_lower, yhat_upper, last_year, last_employed,
       100 * yhat / nullif(last_employed, 0) AS outlook_index
FROM linear_forecast
LEFT JOIN (
    SELECT region, max(year) AS last_year, arg_max(total_employed, year) AS last_employed
    FROM unique_panel
    WHERE total_employed IS NOT NULL
    GROUP BY region
) USING (region)
WHERE is_forecast
