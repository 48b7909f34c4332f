-- uses: cleaned_requests
SELECT count(*) AS total_requests,
       count(*) FILTER (request_id_status = 'missing') AS missing_request_ids,
       count(*) FILTER (request_id_status = 'invalid') AS invalid_request_ids,
       count(*) FILTER (bbl_status = 'missing') AS missing_bbl,
       count(*) FILTER (bbl_status = 'invalid') AS invalid_bbl,
       count(*) FILTER (bbl_status = 'valid') AS bbl_join_eligible_count,
       count(*) FILTER (borough_status = 'unexpected') AS unexpected_borough,
       count(*) FILTER (community_board_status = 'invalid_number') AS invalid_board_numbers,
       count(*) FILTER (community_board_status = 'special_area') AS special_area_boards,
       count(*) FILTER (community_board_status = 'unexpected') AS unexpected_board,
       count(*) FILTER (incident_zip_status = 'missing') AS missing_zip,
       count(*) FILTER (incident_zip_status = 'invalid_format') AS invalid_zip,
       count(*) - count(complaint_type) AS missing_complaint_type,
       count(*) - count(complaint_detail) AS missing_complaint_detail,
       count(*) - count(agency) AS missing_agency,
       count(*) FILTER (has_invalid_field) AS rows_with_invalid_fields
FROM cleaned_requests
