-- uses: script_panel
SELECT *
FROM script_panel
QUALIFY row_number() OVER (PARTITION BY year, region ORDER BY total_employed DESC NULLS LAST) = 1
