SELECT store_id, date_id, revenue, transactions, update_id FROM winning_updates
