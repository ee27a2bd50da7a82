-- uses: linear_forecast
SELECT request_id, region_name, if(region IS NULL, 404, 200) AS status_code,
       CASE is_forecast WHEN true THEN 'forecast' WHEN false THEN 'historical' END AS section,
       region, year, yhat, yhat_lower, yhat_upper
FROM region_requests
LEFT JOIN linear_forecast ON lower(region) = lower(region_name)
WHERE endpoint = 'forecast'
