WITH earlier AS (
    SELECT store_id, region, date_id + 364 AS date_id, revenue AS earlier_revenue
    FROM facts
    WHERE date_id + 364 BETWEEN anchor - 90 AND anchor
), paired AS (
    SELECT region, store_id, revenue, earlier_revenue,
           revenue > 0 AND earlier_revenue > 0 AS comparable
    FROM window_facts FULL JOIN earlier USING (region, store_id, date_id)
)
SELECT region, coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS total_revenue,
       coalesce(sum(earlier_revenue), 0)::DECIMAL(22, 2) AS revenue_year_before,
       total_revenue::DOUBLE / nullif(revenue_year_before, 0) - 1 AS total_growth,
       count(DISTINCT store_id) FILTER (comparable) AS comparable_stores,
       (sum(revenue) FILTER (comparable))::DOUBLE / sum(earlier_revenue) FILTER (comparable) - 1
           AS like_for_like_growth
FROM paired
GROUP BY region
