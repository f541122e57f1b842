SELECT store_id, sale_date, revenue, transactions FROM valid_store_days
