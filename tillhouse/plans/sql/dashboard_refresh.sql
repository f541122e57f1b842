SELECT region, total_transactions, avg_check, total_revenue,
       total_revenue::DOUBLE / (SELECT nullif(sum(revenue), 0) FROM window_facts) AS revenue_share,
       (SELECT max(date_id) FROM facts) AS anchor_date
FROM region_totals
WHERE total_transactions > 0
