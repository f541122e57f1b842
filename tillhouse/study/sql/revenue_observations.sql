SELECT store_id, date_id, revenue, avg_income, store_age, region FROM window_facts
