SELECT store_id, date_id, revenue, transactions, city, opening_date, region, population, avg_income,
       year(date_id)::INTEGER AS year, quarter(date_id)::INTEGER AS quarter,
       month(date_id)::INTEGER AS month, isodow(date_id)::INTEGER AS weekday
FROM facts
