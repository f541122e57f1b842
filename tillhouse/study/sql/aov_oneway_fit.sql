WITH means AS (
    SELECT region, count(*) AS n, avg(aov) AS mean_aov, var_samp(aov) AS variance
    FROM window_facts
    WHERE aov IS NOT NULL
    GROUP BY region
)
SELECT *,
       if(rank() OVER by_name > 1, mean_aov - first_value(mean_aov) OVER by_name, NULL) AS coef,
       if(rank() OVER by_name > 1, sqrt(
           sum((n - 1) * variance) OVER () / sum(n - 1) OVER ()
           * (1 / n + 1 / first_value(n) OVER by_name)
       ), NULL) AS se
FROM means
WINDOW by_name AS (ORDER BY region)
