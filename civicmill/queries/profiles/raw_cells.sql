-- Every value of both raw tables; `text` is the value trimmed, or null if it is blank.
SELECT *, nullif(trim(value, ' '), '') AS text FROM (
    SELECT 'requests' AS dataset, * FROM service_requests UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lots', * FROM tax_lots UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
