SELECT region, store_age, avg(aov) AS avg_check, avg_income, population
FROM window_facts
GROUP BY ALL
