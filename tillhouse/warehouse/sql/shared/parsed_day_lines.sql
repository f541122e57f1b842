-- Lines of takings with their typed fields and the fault that each shows on its own.
SELECT line_id, file_name, [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields,
       try_cast(regexp_extract(fields[1], '^-?[0-9]+$') AS BIGINT) AS store_id,
       try_cast(regexp_extract(fields[2], '^\d{4}-\d\d-\d\d$') AS DATE) AS sale_date,
       try_cast(regexp_extract(fields[3], '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(30, 2)) AS revenue,
       try_cast(regexp_extract(fields[4], '^-?[0-9]+$') AS INTEGER) AS transactions,
       CASE WHEN len(fields) IS DISTINCT FROM 4 THEN 'malformed'
            WHEN list_contains(fields, '') THEN 'missing'
            WHEN store_id IS NULL OR transactions IS NULL
                 OR (year(sale_date) > 0 AND abs(revenue) < 10000000000) IS NOT TRUE THEN 'type'
            WHEN revenue < 0 OR transactions < 0 THEN 'negative' END AS fault
FROM store_day_lines
WHERE line IS DISTINCT FROM 'store_id,date,revenue,transactions'
