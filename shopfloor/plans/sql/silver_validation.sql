-- The clean table: valid raw rows with their enrichment.
SELECT * FROM clean
