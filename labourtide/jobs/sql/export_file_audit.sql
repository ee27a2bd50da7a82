-- uses: landed_lines
SELECT file_id, feed, release_date, n_deliveries,
       coalesce(lines, 0) AS n_lines,
       coalesce(blank, 0) AS n_blank,
       coalesce(landed, 0) AS n_landed,
       greatest(n_lines - 10, 0) - n_blank - n_landed AS n_rejected,
       coalesce(landed - figures, 0) AS n_null_figures
FROM (SELECT file_id, feed, release_date, count(*) AS n_deliveries FROM export_files GROUP BY ALL)
LEFT JOIN (
    SELECT file_id, count(*) AS lines, count(*) FILTER (line_no > 10 AND line = '') AS blank
    FROM delivered_lines
    WHERE kind = 'export'
    GROUP BY file_id
) USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS landed, count(thousands) AS figures FROM landed_lines GROUP BY file_id
) USING (file_id)
WHERE feed IN ('total', 'sector', 'age')
