-- Each region's mean order value in the window, with its 95% interval.
SELECT region, avg(aov) AS avg_check, stddev_samp(aov) / sqrt(count(*)) AS std_error,
       avg_check - 1.96 * std_error AS ci_lower, avg_check + 1.96 * std_error AS ci_upper
FROM window_facts
GROUP BY region
