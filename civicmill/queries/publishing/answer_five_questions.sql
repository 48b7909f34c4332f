-- uses: usable_requests, lot_lookup, matched_requests, property_profile
-- uses: report_top_boards, report_slowest, report_top_repeat_types, report_outliers_by_land_use, report_top_variety
SELECT 1 AS question, place, community_board AS subject, borough AS qualifier, requests::DOUBLE AS measure
FROM report_top_boards
UNION ALL SELECT 2, place, agency, complaint_type, median_hours FROM report_slowest
UNION ALL SELECT 3, place, complaint_type, NULL, properties FROM report_top_repeat_types
UNION ALL SELECT 4, place, land_use_name, NULL, flagged_properties FROM report_outliers_by_land_use
UNION ALL SELECT 5, place, building_class, land_use_name, avg_types_per_property FROM report_top_variety
