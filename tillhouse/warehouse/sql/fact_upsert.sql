SELECT store_id, date_id, revenue, transactions, outcome FROM merged_facts
