-- uses: silver_requests
SELECT request_id, (status = 'Closed') IS TRUE AS is_closed_status, due_at, resolution_action_updated_at,
       residential_area_sqft, commercial_area_sqft
FROM silver_requests
