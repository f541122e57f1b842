SELECT region, total_transactions, avg_check, (z_avg_check - z_transactions) / sqrt(2) AS contrast,
       if(contrast > 0, 'price_driven', 'volume_driven') AS market_type
FROM region_scores
