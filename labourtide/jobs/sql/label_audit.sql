-- uses: scheduled_rows, script_rows
SELECT scheduled.feed, scheduled.label AS category_label, n_rows,
       scheduled.category AS scheduled_class, script.category AS script_class,
       scheduled.category = script.category AS agree
FROM (SELECT feed, label, category, count(*) AS n_rows FROM scheduled_rows GROUP BY ALL) scheduled
JOIN (SELECT DISTINCT feed, label, category FROM script_rows) script
  ON scheduled.feed = script.feed AND scheduled.label IS NOT DISTINCT FROM script.label
WHERE scheduled.feed <> 'total'
