SELECT region, year(date_id)::INTEGER AS year, month(date_id)::INTEGER AS month,
       sum(revenue)::DECIMAL(18, 2) AS total_revenue,
       sum(transactions)::BIGINT AS total_transactions,
       count(DISTINCT store_id)::INTEGER AS stores_count
FROM final_facts
GROUP BY ALL
