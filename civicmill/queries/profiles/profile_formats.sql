-- uses: raw_cells
SELECT dataset, column_name,
       CASE WHEN text IS NULL THEN 'missing'
            WHEN column_name = 'bbl' THEN if(regexp_full_match(text, '[1-5]\d{9}'), 'valid', 'invalid')
            WHEN column_name = 'unique_key' THEN if(regexp_full_match(text, '\d+'), 'valid', 'invalid')
            WHEN column_name = 'community_board' AND contains(upper(text), 'UNSPECIFIED') THEN 'unspecified'
            WHEN column_name = 'community_board'
                 AND regexp_full_match(upper(text), '\d\d (BRONX|BROOKLYN|MANHATTAN|QUEENS|STATEN ISLAND)')
            THEN 'numbered_format'
            WHEN column_name = 'incident_zip' AND regexp_full_match(text, '\d{5}') THEN 'five_digit'
            WHEN column_name = 'incident_zip' AND regexp_full_match(text, '\d{5}-\d{4}') THEN 'zip_plus_four'
            WHEN dataset = 'lots' AND regexp_full_match(text, '\d+') THEN 'valid_integer'
            WHEN dataset = 'lots' AND regexp_full_match(text, '\d{1,3}(,\d{3})+') THEN 'comma_formatted'
            ELSE 'unexpected' END AS format_class,
       count(*) AS records
FROM raw_cells
WHERE column_name IN ('bbl', 'unique_key', 'community_board', 'incident_zip', 'unitsres', 'unitstotal', 'numbldgs',
                      'lotarea', 'bldgarea')
GROUP BY ALL
