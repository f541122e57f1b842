SELECT region, region_group, stores, total_revenue,
       total_revenue::DOUBLE / store_days AS revenue_per_day,
       total_revenue::DOUBLE / population AS revenue_per_capita,
       total_transactions / population AS transactions_per_capita,
       avg_check / nullif(avg_income, 0) AS check_to_income,
       rank() OVER (ORDER BY total_revenue DESC)::INTEGER AS revenue_rank,
       rank() OVER (ORDER BY total_revenue::DOUBLE / population DESC)::INTEGER AS per_capita_rank
FROM region_totals
