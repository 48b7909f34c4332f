-- uses: screened_requests
SELECT request_id, created_at_raw, created_at, creation_fault AS quality_reason
FROM screened_requests WHERE id_fault IS NULL AND creation_fault IS NOT NULL
