-- Store lines with their typed fields and status.
SELECT *, coalesce(fault, if(
           line_id = min(line_id) OVER (PARTITION BY fault, store_id), 'accepted', 'duplicate'
       )) AS status
FROM (
    SELECT *,
           CASE WHEN len(fields) IS DISTINCT FROM 4 THEN 'malformed'
                WHEN list_contains(fields, '') THEN 'missing'
                WHEN store_id IS NULL OR greatest(length(city), length(region)) > 255
                     OR (year(opening_date) > 0) IS NOT TRUE THEN 'type'
                WHEN region NOT IN (SELECT region FROM judged_region_lines WHERE fault IS NULL)
                    THEN 'orphan' END AS fault
    FROM (
        SELECT line_id, [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields,
               try_cast(regexp_extract(fields[1], '^-?[0-9]+$') AS BIGINT) AS store_id,
               fields[2] AS city, fields[3] AS region,
               try_cast(regexp_extract(fields[4], '^\d{4}-\d\d-\d\d$') AS DATE) AS opening_date
        FROM store_lines
        WHERE line IS DISTINCT FROM 'store_id,city,region,opening_date'
    )
)
