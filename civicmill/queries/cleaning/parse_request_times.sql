-- uses: cleaned_requests
SELECT request_id, created_at, closed_at,
       created_at_missing, created_at_parse_failed, created_at_before_1900, created_at_is_future,
       closed_at_missing, closed_at_parse_failed, closed_at_before_1900, closed_at_is_future, closed_before_created
FROM cleaned_requests
