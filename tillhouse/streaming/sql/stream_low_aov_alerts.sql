SELECT update_id, store_id, date_id, region, revenue::DOUBLE / nullif(transactions, 0) AS aov,
       ci_lower
FROM valid_updates JOIN known_stores USING (store_id) JOIN region_intervals USING (region)
WHERE date_id > (SELECT max(date_id) FROM facts) AND aov < ci_lower
