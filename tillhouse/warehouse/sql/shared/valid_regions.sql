-- Distinct regions with valid figures, and their income group.
SELECT DISTINCT trim(region, ' ') AS region, population, avg_income,
       if(avg_income >= 45000, 'Rich', if(avg_income <= 26000, 'Depressed', 'Moderate'))
           AS region_group
FROM raw_regions
WHERE region IS NOT NULL AND population > 0 AND avg_income >= 0
