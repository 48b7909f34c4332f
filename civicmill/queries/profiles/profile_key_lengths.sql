-- uses: raw_cells
SELECT dataset,
       CASE WHEN text IS NULL THEN 'missing' WHEN regexp_full_match(text, '[1-5]\d{9}') THEN 'valid_format'
            ELSE 'invalid_format' END AS key_status,
       length(text)::INT AS key_length, count(*) AS records
FROM raw_cells WHERE column_name = 'bbl' GROUP BY ALL
