-- uses: cleaned_requests
SELECT request_id, source.problem AS complaint_type_raw, complaint_type,
       source.problem_detail AS complaint_detail_raw, complaint_detail, source.agency AS agency_raw, agency
FROM cleaned_requests
