WITH recent AS (
    SELECT region, revenue::DOUBLE / nullif(transactions, 0) AS aov
    FROM merged_facts
    QUALIFY date_id >= max(date_id) OVER () - 90
)
SELECT region, count(*) AS store_days, avg(aov) AS avg_check,
       stddev_samp(aov) / sqrt(store_days) AS std_error,
       avg_check - 1.96 * std_error AS ci_lower, avg_check + 1.96 * std_error AS ci_upper
FROM recent
GROUP BY region
