-- Distinct stores that have an id and name a region.
SELECT DISTINCT store_id, trim(city, ' ') AS city, trim(region, ' ') AS region, opening_date
FROM raw_stores
WHERE store_id IS NOT NULL AND region IS NOT NULL
