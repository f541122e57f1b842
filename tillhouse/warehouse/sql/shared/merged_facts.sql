-- The facts after all delivered takings, with the dimensions of the first load.
SELECT store_id, date_id, coalesce(u.region, f.region) AS region,
       coalesce(u.revenue, f.revenue) AS revenue,
       coalesce(u.transactions, f.transactions) AS transactions,
       CASE WHEN f.revenue IS NULL THEN 'inserted'
            WHEN u.revenue != f.revenue OR u.transactions != f.transactions THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM facts f FULL JOIN winning_updates u USING (store_id, date_id)
