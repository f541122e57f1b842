-- The facts of the calendar year up to the latest one.
SELECT * FROM facts WHERE date_id >= anchor - INTERVAL 1 YEAR
