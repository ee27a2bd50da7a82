-- uses: unique_panel
SELECT median(manufacturing_share) AS manufacturing_median, median(healthcare_share) AS healthcare_median
FROM unique_panel
WHERE year = 2019
