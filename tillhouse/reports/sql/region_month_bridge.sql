WITH months AS (
    SELECT region, sales_month, sum(revenue) AS takings, sum(transactions)::BIGINT AS traffic,
           takings::DOUBLE / nullif(traffic, 0) AS avg_check
    FROM facts
    GROUP BY region, sales_month
)
SELECT m.region, m.sales_month, (m.takings - p.takings)::DECIMAL(18, 2) AS revenue_change,
       (m.traffic - p.traffic) * (m.avg_check + p.avg_check) / 2 AS traffic_effect,
       (m.avg_check - p.avg_check) * (m.traffic + p.traffic) / 2 AS check_effect
FROM months m
JOIN months p ON p.region = m.region AND p.sales_month + INTERVAL 1 MONTH = m.sales_month
