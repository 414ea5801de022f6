-- The saved state holds the same levels as a batch run gives.
SELECT * FROM stock_levels
