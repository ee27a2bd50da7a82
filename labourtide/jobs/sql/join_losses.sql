-- uses: scheduled_rows
SELECT year, region,
       bool_or(feed = 'total') AS in_total, bool_or(feed = 'sector') AS in_sector, bool_or(feed = 'age') AS in_age,
       max(persons) FILTER (feed = 'total') AS lost_employed
FROM scheduled_rows
WHERE kept AND region IS NOT NULL
GROUP BY year, region
HAVING count(DISTINCT feed) < 3
