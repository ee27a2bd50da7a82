-- uses: delivered_lines
WITH files AS (
    SELECT 'export' AS kind, file_id, feed FROM export_files
    UNION
    SELECT 'dump', dump_id, feed FROM table_dumps
), layouts(feed, labels) AS (
    VALUES ('total', ['Work status <3>']),
           ('sector', ['Work status <3>', 'Tätigkeitsfeld (grob)']),
           ('age', ['Altersstufe jünger/älter'])
), headers AS (
    SELECT kind, file_id, feed, coalesce(fields, []) AS given,
           ['Values', 'Year', 'Region (level 2) <all>'] || labels || ['Number', 'Annotations'] AS expected
    FROM files
    JOIN layouts USING (feed)
    LEFT JOIN (
        SELECT kind, file_id, fields FROM delivered_lines WHERE line_no = if(kind = 'export', 10, 1)
    ) USING (kind, file_id)
), named AS (
    SELECT *, [field FOR field IN given IF NOT starts_with(field, 'Unnamed:')] AS header_names FROM headers
)
SELECT *, n_missing + n_moved + n_extra = 0 AS passed
FROM (
    SELECT kind AS origin, file_id, feed, header_names,
           len([field FOR field IN expected IF NOT list_contains(header_names, field)])::INTEGER AS n_missing,
           len([field FOR field, place IN expected
                IF list_contains(header_names, field) AND given[place] IS DISTINCT FROM field])::INTEGER AS n_moved,
           len([field FOR field, place IN header_names
                IF NOT list_contains(expected, field) OR list_position(header_names, field) < place])::INTEGER AS n_extra
    FROM named
)
