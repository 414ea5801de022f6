-- A stream ends in the same levels as a batch run.
SELECT * FROM stock_levels
