WITH accepted AS (
    SELECT * FROM valid_updates SEMI JOIN known_stores USING (store_id)
), applied AS (
    SELECT * FROM accepted
    QUALIFY update_id = max(update_id) OVER (PARTITION BY store_id, date_id, batch_no)
), steps AS (
    SELECT update_id, a.revenue, a.transactions,
           coalesce(lag(a.revenue) OVER batches, f.revenue) AS old_revenue,
           coalesce(lag(a.transactions) OVER batches, f.transactions) AS old_transactions
    FROM applied a LEFT JOIN facts f USING (store_id, date_id)
    WINDOW batches AS (PARTITION BY store_id, date_id ORDER BY batch_no)
), judged AS (
    SELECT batch_no, revenue - coalesce(old_revenue, 0) AS change,
           CASE WHEN update_id NOT IN (SELECT update_id FROM accepted) THEN 'rejected'
                WHEN revenue IS NULL THEN 'superseded'
                WHEN old_revenue IS NULL THEN 'inserted'
                WHEN revenue = old_revenue AND transactions = old_transactions THEN 'unchanged'
                ELSE 'updated' END AS fate
    FROM (SELECT DISTINCT update_id, batch_no FROM store_day_updates)
    LEFT JOIN steps USING (update_id)
)
SELECT batch_no, count(*) AS received,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate = 'updated') AS updated,
       count(*) FILTER (fate = 'unchanged') AS unchanged,
       coalesce(sum(change), 0)::DECIMAL(22, 2) AS revenue_change
FROM judged
GROUP BY batch_no
