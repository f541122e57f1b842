WITH places AS (
    SELECT 'top' AS side, row_number() OVER (ORDER BY pc2 DESC, region) AS place, *
    FROM region_scores
    UNION ALL
    SELECT 'bottom', row_number() OVER (ORDER BY pc2, region), * FROM region_scores
)
SELECT side, place::INTEGER AS place, region, pc1, pc2, place <= 5 AS headline
FROM places
WHERE place <= 10
