-- uses: cleaned_versions, lot_lookup
SELECT update_id, request_id, false AS accepted, quality_reason FROM cleaned_versions WHERE quality_reason IS NOT NULL
UNION ALL BY NAME
SELECT update_id, request_id, true AS accepted, created_at, status, resolution_hours, lifecycle_quality_status,
       complaint_type, agency, version.borough, version.bbl,
       if(lot.bbl IS NULL, 'unmatched', 'matched') AS lot_match_status,
       lot.land_use AS lot_land_use
FROM cleaned_versions version LEFT JOIN lot_lookup lot ON lot.bbl = version.bbl WHERE quality_reason IS NULL
