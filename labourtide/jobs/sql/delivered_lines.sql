-- Every line of every distinct export and dump, with its fields.
-- Latin-1 becomes UTF-8 by rewriting each byte from 0x80 on as two, in hexadecimal.
WITH files AS (
    SELECT 'export' AS kind, file_id, feed, release_date,
           decode(unhex(replace(
               regexp_replace(hex(content), '(..)', ' \1', 'g')
                   .regexp_replace(' ([89AB])', 'C2\1', 'g')
                   .replace(' C', 'C38').replace(' D', 'C39').replace(' E', 'C3A').replace(' F', 'C3B'),
               ' ', ''))) AS body
    FROM (SELECT DISTINCT file_id, feed, release_date, content FROM export_files)
    UNION ALL
    SELECT 'dump', dump_id, feed, NULL, decode(content) FROM table_dumps
), lines AS (
    SELECT kind, file_id, feed, release_date, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(regexp_replace(body, '\r?\n$', ''), '\r?\n') AS parts FROM files)
    WHERE body <> '' AND feed IN ('total', 'sector', 'age')
), split AS (
    SELECT *,
           [nullif(CASE WHEN part LIKE '"%"' THEN replace(part[2:-2], '""', '"') ELSE part END, '')
            FOR part IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields,
           CASE feed WHEN 'sector' THEN 6 ELSE 5 END AS figure
    FROM lines
)
SELECT kind, file_id, feed, release_date, line_no, line, fields,
       fields[1] AS unit, fields[2] AS year_text, fields[3] AS region_label,
       CASE WHEN feed <> 'age' THEN fields[4] END AS labour_status,
       CASE WHEN feed <> 'total' THEN fields[figure - 1] END AS category_label,
       CASE WHEN regexp_full_match(fields[figure], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(fields[figure] AS DOUBLE) END AS thousands,
       fields[figure + 1] AS note
FROM split
