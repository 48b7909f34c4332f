-- uses: cleaned_requests
WITH pairs AS (
    SELECT unnest(['bbl', 'borough', 'community_board', 'incident_zip', 'complaint_type', 'complaint_detail', 'agency'])
               AS column_name,
           unnest([source.bbl, source.borough, source.community_board, source.incident_zip, source.problem,
                   source.problem_detail, source.agency]) AS raw_value,
           unnest([bbl, borough, community_board, incident_zip, complaint_type, complaint_detail, agency])
               AS clean_value
    FROM cleaned_requests
)
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw_value))::INT AS place,
       raw_value, clean_value, count(*) AS records
FROM pairs WHERE raw_value IS DISTINCT FROM clean_value GROUP BY column_name, raw_value, clean_value QUALIFY place <= 5
