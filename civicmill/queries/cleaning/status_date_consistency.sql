-- uses: cleaned_requests
SELECT request_id, status_raw, status, closed_status_missing_closed_date, non_closed_status_has_closed_date,
       status_date_consistency
FROM cleaned_requests
