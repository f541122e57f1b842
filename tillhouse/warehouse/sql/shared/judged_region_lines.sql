-- Region lines with their typed fields and status.
SELECT *, coalesce(fault, if(
           line_id = min(line_id) OVER (PARTITION BY fault, region), 'accepted', 'duplicate'
       )) AS status
FROM (
    SELECT line_id, [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields,
           fields[1] AS region,
           try_cast(regexp_extract(fields[2], '^-?[0-9]+$') AS BIGINT) AS population,
           try_cast(regexp_extract(fields[3], '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(30, 2)) AS income,
           CASE WHEN len(fields) IS DISTINCT FROM 3 THEN 'malformed'
                WHEN list_contains(fields, '') THEN 'missing'
                WHEN length(region) > 255 OR population IS NULL
                     OR (abs(income) < 100000000) IS NOT TRUE THEN 'type' END AS fault
    FROM region_lines
    WHERE line IS DISTINCT FROM 'region,population,avg_income'
)
