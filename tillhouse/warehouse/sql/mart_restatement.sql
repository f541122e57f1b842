WITH states AS (
    SELECT 'before' AS state, region, date_id, revenue, transactions FROM facts
    UNION ALL
    SELECT 'moved', s.region, date_id, revenue, 0 FROM facts JOIN final_stores s USING (store_id)
    UNION ALL
    SELECT 'after', region, date_id, revenue, transactions FROM final_facts
)
SELECT region, year(date_id)::INTEGER AS year, month(date_id)::INTEGER AS month,
       sum(if(state = 'before', revenue, 0))::DECIMAL(18, 2) AS revenue_before,
       sum(if(state = 'after', revenue, 0))::DECIMAL(18, 2) AS revenue_after,
       sum(if(state = 'before', -transactions, transactions))::BIGINT AS transactions_change,
       (sum(if(state = 'moved', revenue, 0)) - revenue_before)::DECIMAL(18, 2) AS moved_revenue,
       (revenue_after - revenue_before - moved_revenue)::DECIMAL(18, 2) AS delivered_revenue
FROM states
GROUP BY region, year, month
HAVING revenue_before != revenue_after OR transactions_change != 0
