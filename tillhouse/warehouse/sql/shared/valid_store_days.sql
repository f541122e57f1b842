-- Distinct takings with valid measures, of any store and year.
SELECT DISTINCT * FROM raw_store_days WHERE revenue >= 0 AND transactions >= 0
