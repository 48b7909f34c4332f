-- uses: cleaned_requests
WITH found AS (
    SELECT 'unexpected_board' AS finding, source.* FROM cleaned_requests WHERE community_board_status = 'unexpected'
    UNION ALL SELECT 'address_type_bbl', source.* FROM cleaned_requests WHERE trim(source.address_type, ' ') = 'BBL'
    UNION ALL SELECT 'missing_problem', source.* FROM cleaned_requests WHERE complaint_type IS NULL
)
SELECT finding, unique_key, created_date, agency, problem, problem_detail, status, address_type, incident_address,
       incident_zip, borough, community_board, bbl
FROM found
