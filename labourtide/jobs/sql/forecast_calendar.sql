-- uses: labour_panel
SELECT region, year, make_date(year, 1, 1) AS ds, y, is_added,
       year > (SELECT max(year) FROM labour_panel) AS is_forecast
FROM (
    SELECT region, year, total_employed AS y, false AS is_added FROM labour_panel
    UNION ALL
    SELECT region, max(year) + unnest([1, 2, 3]), NULL, true FROM labour_panel GROUP BY region
)
