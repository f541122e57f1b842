-- The store dimension after all deliveries.
SELECT store_id, city, region, region_id, opening_date, batch_no AS last_batch,
       first_value(batch_no) OVER versions AS known_from
FROM (
    SELECT *, NULL AS batch_no, NULL AS update_id FROM valid_stores
    UNION
    SELECT store_id, trim(city, ' '), trim(region, ' '), opening_date, batch_no, update_id
    FROM store_updates
    WHERE store_id IS NOT NULL
) JOIN final_regions USING (region)
WHERE first_batch IS NULL OR first_batch <= batch_no
WINDOW versions AS (PARTITION BY store_id ORDER BY batch_no NULLS FIRST, update_id)
QUALIFY lead(store_id) OVER versions IS NULL
