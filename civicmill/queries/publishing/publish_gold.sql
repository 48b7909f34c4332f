-- uses: usable_requests, lot_lookup, silver_requests, matched_requests, duration_statistics
-- uses: demand_by_area_month, demand_by_complaint_borough, resolution_by_agency_complaint, resolution_by_borough_month
-- uses: property_profile, property_repeat_problems, property_repeat_summary, property_peer_comparison
-- uses: property_type_variety
SELECT 'silver_requests' AS table_name, count(*) AS row_count FROM silver_requests
UNION ALL SELECT 'demand_by_area_month', count(*) FROM demand_by_area_month
UNION ALL SELECT 'demand_by_complaint_borough', count(*) FROM demand_by_complaint_borough
UNION ALL SELECT 'resolution_by_agency_complaint', count(*) FROM resolution_by_agency_complaint
UNION ALL SELECT 'resolution_by_borough_month', count(*) FROM resolution_by_borough_month
UNION ALL SELECT 'property_profile', count(*) FROM property_profile
UNION ALL SELECT 'property_repeat_problems', count(*) FROM property_repeat_problems
UNION ALL SELECT 'property_repeat_summary', count(*) FROM property_repeat_summary
UNION ALL SELECT 'property_peer_comparison', count(*) FROM property_peer_comparison
UNION ALL SELECT 'property_type_variety', count(*) FROM property_type_variety
