-- uses: landed_lines
SELECT release_date, feed, n_files, coalesce(n_rows, 0) AS n_rows, persons
FROM (SELECT release_date, feed, count(DISTINCT file_id) AS n_files FROM export_files GROUP BY ALL)
LEFT JOIN (
    SELECT release_date, feed, count(*) AS n_rows, sum(persons)::BIGINT AS persons FROM landed_lines GROUP BY ALL
) USING (release_date, feed)
WHERE feed IN ('total', 'sector', 'age')
