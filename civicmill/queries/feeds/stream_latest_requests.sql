-- uses: latest_usable_versions
SELECT request_id, update_id, published_at, created_at, closed_at, status, resolution_hours, complaint_type, agency,
       borough, bbl
FROM latest_usable_versions
