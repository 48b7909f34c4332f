-- uses: cleaned_lots
SELECT bbl, residential_units, total_units, number_of_buildings, lotarea, lotarea_status, bldgarea, bldgarea_status,
       yearbuilt, yearbuilt_status
FROM cleaned_lots
