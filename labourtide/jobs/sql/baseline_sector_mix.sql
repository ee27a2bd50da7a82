-- uses: unique_panel
SELECT row_number() OVER (ORDER BY manufacturing_share DESC NULLS LAST, region) AS place,
       region, manufacturing_share, healthcare_share
FROM unique_panel
WHERE year = 2019
