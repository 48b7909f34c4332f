-- uses: screened_requests
SELECT request_id, request_id_status, bbl, bbl_status, borough, borough_status, community_board, community_board_status,
       incident_zip, incident_zip_status, complaint_type, complaint_detail, agency, bbl_join_eligible, has_invalid_field
FROM screened_requests WHERE id_fault IS NULL
