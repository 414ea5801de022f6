-- Storing the levels or not makes no difference to them.
SELECT * FROM stock_levels
