-- The newest valid version of each delivered day of a store of the first load.
SELECT *
FROM valid_updates JOIN known_stores USING (store_id)
QUALIFY row_number() OVER (
    PARTITION BY store_id, date_id ORDER BY batch_no DESC, update_id DESC
) = 1
