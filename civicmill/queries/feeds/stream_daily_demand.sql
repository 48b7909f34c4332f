-- uses: cleaned_versions
SELECT created_at::DATE AS request_date, borough, complaint_type, count(DISTINCT request_id) AS total_requests
FROM cleaned_versions WHERE quality_reason IS NULL GROUP BY ALL
