-- uses: raw_cells
SELECT dataset, text AS key_value, count(*) AS occurrences
FROM raw_cells WHERE text IS NOT NULL AND (column_name = 'unique_key' OR dataset = 'lots' AND column_name = 'bbl')
GROUP BY ALL HAVING count(*) > 1
