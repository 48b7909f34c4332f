-- uses: cleaned_lots
SELECT source.bbl AS bbl_raw, bbl, bbl_status, source.borough AS borough_raw, borough,
       source.landuse AS land_use_raw, land_use, land_use_status,
       source.bldgclass AS building_class_raw, building_class, building_class_status
FROM cleaned_lots
