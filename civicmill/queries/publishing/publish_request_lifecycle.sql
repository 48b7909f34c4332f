-- uses: cleaned_requests
SELECT request_id, created_at, closed_at, status, request_year, request_month, resolution_hours,
       lifecycle_quality_status
FROM cleaned_requests WHERE creation_fault IS NULL
