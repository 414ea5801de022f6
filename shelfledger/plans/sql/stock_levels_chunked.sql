-- Slicing changes how the work is divided, not the levels.
SELECT * FROM stock_levels
