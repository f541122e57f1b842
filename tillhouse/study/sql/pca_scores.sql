SELECT region, z_transactions, z_avg_check, pc1, pc2 FROM region_scores
