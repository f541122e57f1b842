-- The facts of the 91 days up to the latest one.
SELECT * FROM facts WHERE date_id >= anchor - 90
