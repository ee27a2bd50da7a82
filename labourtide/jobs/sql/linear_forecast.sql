-- uses: forecast_calendar, straight_lines
SELECT year, region, yhat, yhat - margin AS yhat_lower, yhat + margin AS yhat_upper, is_forecast
FROM (
    SELECT year, region, is_forecast,
           mean_y + slope * (year - mean_year) AS yhat,
           1.959964 * sqrt(noise * (1 + 1 / n + (year - mean_year) ** 2 / spread)) AS margin
    FROM (SELECT DISTINCT region, year, is_forecast FROM forecast_calendar)
    LEFT JOIN (SELECT * FROM straight_lines WHERE cutoff_year = 2025) USING (region)
)
