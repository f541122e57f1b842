SELECT region, date_id, sum(revenue)::DECIMAL(18, 2) AS total_revenue,
       sum(transactions)::BIGINT AS total_transactions,
       count(DISTINCT store_id)::INTEGER AS stores_count
FROM facts
GROUP BY ALL
