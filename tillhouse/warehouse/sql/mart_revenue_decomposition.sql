SELECT region, region_group, total_revenue, total_transactions, avg_check FROM region_totals
