-- uses: cleaned_lots
SELECT column_name, count(*) - count(value) AS null_values, count(*) FILTER (value = 0) AS zero_values,
       min(nullif(value, 0)) AS min_nonzero, max(value) AS max_value, count(*) FILTER (value > 1000000) AS above_million
FROM cleaned_lots UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    residential_units, total_units, number_of_buildings, lotarea, bldgarea, yearbuilt))
GROUP BY ALL
