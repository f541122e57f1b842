WITH judged AS (
    SELECT *,
           CASE WHEN revenue IS NULL OR transactions IS NULL THEN 'null_measure'
                WHEN revenue < 0 OR transactions < 0 THEN 'negative_measure'
                WHEN row_number() OVER equal_rows > 1 THEN 'repeat'
                WHEN (store_id IN (SELECT store_id FROM raw_stores)) IS NOT TRUE
                    THEN 'unknown_store'
                WHEN store_id NOT IN (SELECT store_id FROM known_stores) THEN 'no_region'
                WHEN year(sale_date) NOT BETWEEN 2015 AND 2030 THEN 'outside_calendar'
                ELSE 'loaded' END AS outcome
    FROM raw_store_days
    WINDOW equal_rows AS (PARTITION BY store_id, sale_date, revenue, transactions)
)
SELECT outcome, count(*) AS row_count, count(DISTINCT store_id) AS stores,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS total_revenue,
       coalesce(sum(transactions), 0)::BIGINT AS total_transactions
FROM judged
GROUP BY outcome
