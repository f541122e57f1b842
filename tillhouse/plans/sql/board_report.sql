WITH figures AS (
    SELECT region, date_trunc('quarter', date_id)::DATE AS quarter_start,
           unnest(['revenue', 'transactions', 'aov']) AS metric,
           unnest([revenue::DOUBLE, transactions::DOUBLE, aov]) AS figure
    FROM facts
), quarters AS (
    SELECT region, quarter_start, metric, count(*) AS n, avg(figure) AS mean_value,
           stddev_samp(figure) / sqrt(count(*)) AS std_error,
           mean_value - 1.96 * std_error AS ci_lower, mean_value + 1.96 * std_error AS ci_upper
    FROM figures
    WHERE figure IS NOT NULL
    GROUP BY region, quarter_start, metric
)
SELECT q.*, q.mean_value - p.mean_value AS change,
       CASE abs(change) > 1.96 * sqrt(q.std_error ** 2 + p.std_error ** 2)
           WHEN true THEN if(change > 0, 'up', 'down') WHEN false THEN 'noise'
       END AS verdict
FROM quarters q LEFT JOIN quarters p
    ON p.region = q.region AND p.metric = q.metric AND p.quarter_start + INTERVAL 3 MONTH = q.quarter_start
