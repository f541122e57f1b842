SELECT 'PC1' AS component, min(tilt) / sqrt(2) AS loading_transactions,
       1 / sqrt(2) AS loading_avg_check, var_samp(pc1) AS explained_variance,
       var_pop(pc1) / 2 AS variance_ratio
FROM region_scores
UNION ALL
SELECT 'PC2', -min(tilt) / sqrt(2), 1 / sqrt(2), var_samp(pc2), var_pop(pc2) / 2
FROM region_scores
