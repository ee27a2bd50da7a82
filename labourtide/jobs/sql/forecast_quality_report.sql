-- uses: linear_forecast
WITH whole AS (
    SELECT yhat::BIGINT AS yhat, yhat_lower::BIGINT AS low, yhat_upper::BIGINT AS high FROM linear_forecast
), future AS (
    SELECT DISTINCT year FROM linear_forecast WHERE is_forecast
)
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'has_forecast' AS check_name, 'is_forecast' AS subject, (count(*) = 0)::BIGINT AS violations
    FROM future
    UNION ALL
    SELECT 'horizon', 'year', count(*)
    FROM future FULL JOIN range(2026, 2029) AS expected(wanted) ON year = wanted
    WHERE year IS NULL OR wanted IS NULL
    UNION ALL SELECT 'interval_order', 'yhat', count(*) - count(*) FILTER (yhat BETWEEN low AND high) FROM whole
    UNION ALL SELECT 'positive', 'yhat', count(*) - count(*) FILTER (yhat > 0) FROM whole
    UNION ALL SELECT 'positive', 'yhat_lower', count(*) - count(*) FILTER (low > 0) FROM whole
)
