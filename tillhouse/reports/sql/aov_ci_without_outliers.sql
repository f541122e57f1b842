WITH judged AS (
    SELECT region, aov, quantile_cont(aov, 0.25) OVER store AS q1,
           quantile_cont(aov, 0.75) OVER store AS q3,
           if(aov BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1), aov, NULL) AS inlier
    FROM window_facts
    WHERE transactions > 0
    WINDOW store AS (PARTITION BY store_id)
)
SELECT region, count(*) - count(inlier) AS outliers, count(inlier) AS kept,
       avg(aov) AS avg_check_all, avg(inlier) AS avg_check,
       avg_check - 1.96 * stddev_samp(inlier) / sqrt(kept) AS ci_lower,
       avg_check + 1.96 * stddev_samp(inlier) / sqrt(kept) AS ci_upper
FROM judged
GROUP BY region
