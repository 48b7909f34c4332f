-- uses: cleaned_requests
WITH offenders (rule_name, listed, key_length, bad_value) AS (
    SELECT 'request_bbl', 10, length(bbl_text)::INT, source.bbl FROM cleaned_requests WHERE bbl_status = 'invalid'
    UNION ALL
    SELECT 'request_zip', 30, NULL, source.incident_zip FROM cleaned_requests
    WHERE NOT regexp_full_match(zip_text, '\d{5}(-\d{4})?')
    UNION ALL
    SELECT 'board_number', 25, NULL, community_board FROM cleaned_requests
    WHERE community_board_status = 'invalid_number'
    UNION ALL
    SELECT 'lot_units', NULL, NULL, unitsres FROM tax_lots WHERE NOT regexp_full_match(trim(unitsres, ' '), '\d+')
), counts AS (
    SELECT *, count(*) AS occurrences FROM offenders GROUP BY ALL
)
SELECT rule_name, key_length,
       (row_number() OVER (PARTITION BY rule_name, key_length ORDER BY occurrences DESC, bad_value))::INT AS place,
       bad_value, occurrences
FROM counts QUALIFY listed IS NULL OR place <= listed
