SELECT max(date_id) AS anchor_date, max(date_id) - 90 AS window_start,
       sum(revenue)::DECIMAL(22, 2) AS total_revenue,
       sum(transactions)::BIGINT AS total_transactions
FROM window_facts
