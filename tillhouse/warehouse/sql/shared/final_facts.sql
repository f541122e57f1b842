-- The facts after all deliveries of regions, stores and takings, under each store's last region.
SELECT store_id, date_id, region, revenue, transactions
FROM (
    SELECT NULL AS update_id, NULL AS batch_no, store_id, date_id, revenue, transactions FROM facts
    UNION ALL
    SELECT * FROM valid_updates
) JOIN final_stores USING (store_id)
WHERE known_from IS NULL OR known_from <= batch_no
QUALIFY row_number() OVER (
    PARTITION BY store_id, date_id ORDER BY batch_no DESC NULLS LAST, update_id DESC
) = 1
