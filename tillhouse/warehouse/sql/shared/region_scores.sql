-- Two standardised features have the diagonals as principal axes. The sign of their correlation,
-- tilt, says which diagonal comes first.
SELECT *, (z_avg_check + tilt * z_transactions) / sqrt(2) AS pc1,
       (z_avg_check - tilt * z_transactions) / sqrt(2) AS pc2
FROM (
    SELECT *,
           (total_transactions - avg(total_transactions) OVER ())
               / stddev_pop(total_transactions) OVER () AS z_transactions,
           (avg_check - avg(avg_check) OVER ()) / stddev_pop(avg_check) OVER () AS z_avg_check,
           if(corr(avg_check, total_transactions) OVER () < 0, -1, 1) AS tilt
    FROM region_totals
    WHERE total_transactions > 0
)
