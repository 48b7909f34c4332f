-- The raw tax lots.
SELECT * FROM tax_lots
