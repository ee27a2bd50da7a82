-- uses: landed_lines
SELECT feed, unit, year_text, region_label, labour_status, category_label, thousands, note
FROM landed_lines
WHERE release_date = (SELECT max(release_date) FROM export_files WHERE feed IN ('total', 'sector', 'age'))
