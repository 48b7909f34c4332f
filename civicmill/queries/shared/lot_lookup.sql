-- The cleaned lots whose key is valid and theirs alone.
-- uses: cleaned_lots
SELECT * FROM cleaned_lots WHERE bbl IS NOT NULL QUALIFY count(*) OVER (PARTITION BY bbl) = 1
