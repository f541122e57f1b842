WITH places AS (
    SELECT 'top' AS side, row_number() OVER (ORDER BY avg_check DESC NULLS LAST, region) AS place, *
    FROM region_intervals
    UNION ALL
    SELECT 'bottom', row_number() OVER (ORDER BY avg_check NULLS LAST, region), *
    FROM region_intervals
)
SELECT side, place::INTEGER AS place, region, avg_check, ci_lower, ci_upper
FROM places
WHERE place <= 10 AND avg_check IS NOT NULL
