-- uses: unique_panel
SELECT region, year, total_employed, median(total_employed) OVER series AS typical_employed,
       total_employed / typical_employed AS ratio
FROM unique_panel
WHERE total_employed > 0
WINDOW series AS (PARTITION BY region)
QUALIFY count(*) OVER series >= 3
    AND (total_employed >= 3 * typical_employed OR 3.0 * total_employed <= typical_employed)
