-- Distinct delivered takings with valid measures and a date in the calendar, of any store.
SELECT DISTINCT update_id, batch_no, store_id, sale_date AS date_id, revenue, transactions
FROM store_day_updates
WHERE revenue >= 0 AND transactions >= 0 AND year(sale_date) BETWEEN 2015 AND 2030
