-- uses: landed_lines
WITH steps AS (
    SELECT lag(release_date) OVER (ORDER BY release_date) AS earlier, release_date AS later
    FROM (SELECT DISTINCT release_date FROM export_files)
    QUALIFY earlier IS NOT NULL
), cells AS (
    SELECT release_date, {'feed': feed, 'year': year, 'region': region, 'label': category_label} AS cell,
           sum(persons)::BIGINT AS persons
    FROM landed_lines
    WHERE region IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT later, cell, was.persons AS old_persons, now.persons AS new_persons,
           CASE WHEN was.release_date IS NULL THEN 'added'
                WHEN now.release_date IS NULL THEN 'removed'
                WHEN was.persons IS DISTINCT FROM now.persons THEN 'revised' END AS change_kind
    FROM (SELECT * FROM cells JOIN steps ON release_date = earlier) was
    FULL JOIN (SELECT * FROM cells JOIN steps ON release_date = later) now USING (later, cell)
)
SELECT later AS release_date, cell.feed AS feed, cell.year AS year, cell.region AS region,
       cell.label AS category_label, change_kind, old_persons, new_persons
FROM compared
WHERE change_kind IS NOT NULL
