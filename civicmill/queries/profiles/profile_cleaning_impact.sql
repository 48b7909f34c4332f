-- uses: clean_request_categories
WITH pairs (column_name, raw, clean) AS (
    SELECT 'complaint_type', complaint_type_raw, complaint_type FROM clean_request_categories
    UNION ALL SELECT 'complaint_detail', complaint_detail_raw, complaint_detail FROM clean_request_categories
    UNION ALL SELECT 'agency', agency_raw, agency FROM clean_request_categories
)
SELECT column_name, count(*) AS total_rows, count(*) - count(clean) AS null_after,
       count(raw) - count(clean) AS nulled_by_cleaning, count(*) FILTER (raw <> clean) AS changed,
       count(*) FILTER (upper(clean) = 'N/A') AS placeholders_left
FROM pairs GROUP BY ALL
