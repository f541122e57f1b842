SELECT store_id, date_id, region, aov FROM window_facts
