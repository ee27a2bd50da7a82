-- uses: labour_panel
SELECT *, count(*) OVER (PARTITION BY year, region) AS n_copies
FROM labour_panel
QUALIFY row_number() OVER (PARTITION BY year, region ORDER BY total_employed DESC NULLS LAST) = 1
