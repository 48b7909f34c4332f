-- uses: cleaned_requests
SELECT request_id, request_id_status, source.bbl AS bbl_raw, bbl, bbl_status, bbl_join_eligible FROM cleaned_requests
