-- The stores of the first load, with their region's figures.
SELECT * FROM valid_stores JOIN valid_regions USING (region)
