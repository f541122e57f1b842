SELECT region, region_id, population, avg_income, first_batch FROM final_regions
