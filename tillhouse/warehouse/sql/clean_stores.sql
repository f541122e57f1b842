SELECT store_id, city, region, opening_date FROM valid_stores
