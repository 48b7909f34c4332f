-- uses: screened_requests
SELECT request_id, source.unique_key, source.created_date, source.closed_date, source.status, source.agency,
       source.problem, source.bbl, source.borough, id_fault AS quality_reason
FROM screened_requests WHERE id_fault IS NOT NULL
