SELECT file_name, coalesce(fault, 'valid') AS status, count(*) AS line_count,
       (sum(revenue) FILTER (fault IS NULL))::DECIMAL(22, 2) AS total_revenue
FROM parsed_day_lines
GROUP BY ALL
