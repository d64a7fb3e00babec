-- Classified lines of current pulls that carry no SKU.
SELECT * FROM ledger_lines WHERE sku IS NULL
