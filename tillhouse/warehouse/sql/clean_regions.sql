SELECT region, population, avg_income FROM valid_regions
