-- uses: cleaned_requests, cleaned_lots
SELECT 'requests' AS dataset, column_name, status_value, count(*) AS records
FROM cleaned_requests UNPIVOT INCLUDE NULLS (status_value FOR column_name IN (
    request_id_status, bbl_status, borough_status, incident_zip_status, community_board_status, status,
    status_date_consistency, lifecycle_quality_status))
GROUP BY ALL
UNION ALL
SELECT 'lots', column_name, status_value, count(*)
FROM cleaned_lots UNPIVOT INCLUDE NULLS (status_value FOR column_name IN (
    bbl_status, land_use_status, building_class_status, lotarea_status, bldgarea_status, yearbuilt_status))
GROUP BY ALL
