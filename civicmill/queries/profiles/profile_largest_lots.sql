-- uses: cleaned_lots
WITH measured AS (
    SELECT source.bbl, source.borough, source.address, source.landuse, source.bldgclass, source.numbldgs,
           bldgarea AS building_area
    FROM cleaned_lots WHERE bldgarea IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY building_area DESC, bbl, borough, address, landuse, bldgclass, numbldgs))::INT
           AS place, *
FROM measured QUALIFY place <= 10
