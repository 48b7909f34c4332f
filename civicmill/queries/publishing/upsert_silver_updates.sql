-- uses: merged_requests AS usable_requests, silver_requests
SELECT request_id, created_at, closed_at, request_year, request_month, status, resolution_hours,
       lifecycle_quality_status,
       complaint_type, agency, borough, community_board, incident_zip, bbl, lot_match_status, lot_land_use,
       lot_building_class, lot_residential_units, lot_yearbuilt, update_id AS last_update_id
FROM silver_requests
