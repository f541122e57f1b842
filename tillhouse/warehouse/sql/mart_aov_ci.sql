SELECT *, row_number() OVER (ORDER BY avg_check DESC NULLS FIRST, region)::INTEGER AS sort_pos
FROM region_intervals
