WITH receipts AS (
    SELECT DISTINCT update_id, make_timestamp(epoch_us(received_at))::DATE AS received_date,
           if(year(sale_date) BETWEEN 2015 AND 2030, received_date - sale_date, NULL) AS lag_days
    FROM store_day_updates
)
SELECT received_date, count(*) AS updates, count(*) - count(lag_days) AS undated,
       count(*) FILTER (lag_days <= 1) AS on_time, count(*) FILTER (lag_days > 1) AS late,
       max(lag_days)::INTEGER AS max_lag_days
FROM receipts
GROUP BY received_date
