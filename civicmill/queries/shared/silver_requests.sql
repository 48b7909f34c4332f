-- The usable requests with the attributes of their lots.
-- uses: usable_requests, lot_lookup
SELECT r.*, CASE WHEN l.bbl IS NULL THEN 'unmatched' ELSE 'matched' END AS lot_match_status,
       l.borough AS lot_borough, l.land_use AS lot_land_use, l.building_class AS lot_building_class,
       l.residential_units AS lot_residential_units, l.total_units AS lot_total_units,
       l.number_of_buildings AS lot_number_of_buildings, l.lotarea AS lot_lotarea, l.bldgarea AS lot_bldgarea,
       l.yearbuilt AS lot_yearbuilt, l.residential_area_sqft, l.commercial_area_sqft
FROM usable_requests r LEFT JOIN lot_lookup l ON l.bbl = r.bbl
