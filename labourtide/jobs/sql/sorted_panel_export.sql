-- uses: labour_panel
SELECT row_number() OVER (ORDER BY region, year, total_employed DESC NULLS LAST) AS row_no, * FROM labour_panel
