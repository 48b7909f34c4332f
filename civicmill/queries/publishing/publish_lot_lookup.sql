-- uses: lot_lookup
SELECT bbl, borough, land_use, building_class, residential_units, total_units, number_of_buildings, lotarea, bldgarea,
       yearbuilt
FROM lot_lookup
