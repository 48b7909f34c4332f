-- The profiled properties with the keys of their peer groups.
-- uses: property_profile
SELECT bbl, coalesce(borough, 'UNKNOWN') AS peer_borough, coalesce(land_use, 'UNKNOWN') AS peer_land_use, unit_band,
       building_class, residential_units, total_requests
FROM property_profile
