WITH points AS (
    SELECT store_id, region, ln(1 + (date_id - opening_date)) AS x, ln(revenue) AS y
    FROM facts
    WHERE store_age = 'new' AND revenue > 0 AND date_id >= opening_date
), fitted AS (
    SELECT *, regr_intercept(y, x) OVER store AS intercept, regr_slope(y, x) OVER store AS slope
    FROM points
    WINDOW store AS (PARTITION BY store_id)
)
SELECT store_id, region, count(*) AS n, intercept, slope,
       sqrt(sum(pow(y - intercept - slope * x, 2)) / (n - 2) / regr_sxx(y, x)) AS slope_se,
       if(min(y) < max(y), regr_r2(y, x), NULL) AS r2
FROM fitted
GROUP BY store_id, region, intercept, slope
HAVING n >= 3
