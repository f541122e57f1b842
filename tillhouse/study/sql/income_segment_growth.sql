WITH cuts AS (
    SELECT avg_income AS cut,
           var_pop(avg_income) OVER below * count(*) OVER below
               + coalesce(var_pop(avg_income) OVER above * count(*) OVER above, 0) AS cost
    FROM valid_regions
    WINDOW below AS (ORDER BY avg_income),
           above AS (ORDER BY avg_income DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
), segmented AS (
    SELECT region, avg_income,
           if(avg_income > (SELECT cut FROM cuts ORDER BY cost, cut LIMIT 1), 'high', 'low')
               AS segment
    FROM valid_regions
), points AS (
    SELECT segment, ln(1 + (date_id - opening_date)) AS x, ln(revenue) AS y
    FROM facts JOIN segmented USING (region)
    WHERE revenue > 0 AND date_id - opening_date BETWEEN 0 AND 365
), curves AS (
    SELECT segment, count(*) AS n, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
           avg(y) - slope * avg(x) AS intercept
    FROM points
    GROUP BY segment
)
SELECT segment, count(*) AS regions, avg(avg_income) AS mean_income, coalesce(n, 0) AS n,
       intercept, slope
FROM segmented LEFT JOIN curves USING (segment)
GROUP BY ALL
