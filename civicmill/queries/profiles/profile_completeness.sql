-- uses: raw_cells
SELECT dataset, column_name, count(*) AS total_rows, count(*) - count(value) AS null_values,
       count(value) - count(text) AS empty_values, count(*) FILTER (upper(text) = 'N/A') AS na_values
FROM raw_cells GROUP BY ALL
