-- uses: delivered_lines
SELECT feed, unit, year_text, region_label, labour_status, category_label, thousands, note
FROM delivered_lines
WHERE kind = 'dump' AND line_no > 1 AND line <> ''
