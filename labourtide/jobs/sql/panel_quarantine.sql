-- uses: panel_faults
SELECT * EXCLUDE (faults, broken),
       concat_ws(',',
                 CASE WHEN 'not_null' IN broken THEN 'not_null' END,
                 CASE WHEN region NOT IN (SELECT region FROM known_regions) THEN 'known_region' END,
                 CASE WHEN 'positive' IN broken THEN 'positive' END,
                 CASE WHEN 'in_range' IN broken THEN 'in_range' END,
                 CASE WHEN 'within_total' IN broken THEN 'within_total' END) AS reasons
FROM (SELECT *, [split_part(fault, ' ', 1) FOR fault IN faults] AS broken FROM panel_faults)
WHERE len(broken) > 0 OR region NOT IN (SELECT region FROM known_regions)
