-- Years, regions and the uniqueness of score rows hold by construction, so three tests can fail.
-- uses: landed_lines
WITH regions AS (
    SELECT release_date, region, count(*) AS n_rows, count(DISTINCT year) AS n_years,
           bool_or(persons IS NULL) AS lacks_total,
           nullif(max(persons) FILTER (year = 2019), 0) IS NULL AS lacks_baseline,
           max(persons) FILTER (year = 2020) IS NULL AS lacks_shock,
           max(persons) FILTER (year = 2023) IS NULL AS lacks_recovery
    FROM (SELECT * FROM landed_lines WHERE feed = 'total')
    SEMI JOIN (SELECT * FROM landed_lines WHERE feed = 'sector') USING (release_date, year, region)
    SEMI JOIN (SELECT * FROM landed_lines WHERE feed = 'age') USING (release_date, year, region)
    GROUP BY release_date, region
), marts AS (
    SELECT release_date, sum(n_rows)::BIGINT AS panel_rows, count(*) AS score_rows,
           sum(n_years + 3)::BIGINT AS model_rows,
           bool_or(lacks_total)::INTEGER + bool_or(lacks_baseline OR lacks_shock)::INTEGER
               + bool_or(lacks_baseline OR lacks_recovery)::INTEGER AS failures
    FROM regions
    GROUP BY release_date
), landed AS (
    SELECT release_date,
           count(*) FILTER (feed = 'total') AS total_rows,
           count(*) FILTER (feed = 'sector') AS sector_rows,
           count(*) FILTER (feed = 'age') AS age_rows
    FROM (SELECT DISTINCT release_date FROM export_files)
    LEFT JOIN landed_lines USING (release_date)
    GROUP BY release_date
)
SELECT landed.*,
       coalesce(panel_rows, 0) AS panel_rows,
       coalesce(score_rows, 0) AS score_rows,
       coalesce(failures, 0) AS failed_tests,
       CASE failed_tests WHEN 0 THEN 'published' ELSE 'blocked' END AS outcome,
       max(release_date) FILTER (failed_tests = 0) OVER so_far AS forecast_release,
       coalesce(arg_max(coalesce(model_rows, 0), release_date) FILTER (failed_tests = 0) OVER so_far, 0)
           AS forecast_rows
FROM landed
LEFT JOIN marts USING (release_date)
WINDOW so_far AS (ORDER BY release_date)
