SELECT upper(axis) AS component, corr(score, total_revenue) AS correlation,
       correlation * correlation AS revenue_r2
FROM region_scores UNPIVOT (score FOR axis IN (pc1, pc2))
GROUP BY axis
