-- uses: usable_requests
SELECT borough, community_board, request_year, request_month, count(*) AS total_requests,
       count(DISTINCT complaint_type) AS unique_complaint_types, count(DISTINCT bbl) AS unique_properties
FROM usable_requests GROUP BY ALL
