-- Every raw lot as `source`, with its cleaned values and statuses.
-- uses: raw_lots
WITH texts AS (
    SELECT l AS source, nullif(trim(COLUMNS(*), ' '), '') FROM raw_lots l
), numbers AS (
    SELECT source, bbl AS bbl_text, landuse, lotarea AS lotarea_text, bldgarea AS bldgarea_text, yearbuilt AS year_text,
           CASE WHEN regexp_full_match(bbl, '[1-5][0-9]{9}') THEN bbl END AS bbl,
           MAP {'MN': 'MANHATTAN', 'BX': 'BRONX', 'BK': 'BROOKLYN', 'QN': 'QUEENS',
                'SI': 'STATEN ISLAND'}[upper(borough)]
               AS borough,
           CASE WHEN regexp_full_match(landuse, '[1-9]|10|11') THEN landuse END AS land_use,
           upper(bldgclass) AS building_class,
           try_cast(regexp_extract(replace(unitsres, ',', ''), '^[+-]?[0-9]+$') AS BIGINT) AS residential_units,
           try_cast(regexp_extract(replace(unitstotal, ',', ''), '^[+-]?[0-9]+$') AS BIGINT) AS total_units,
           try_cast(regexp_extract(replace(numbldgs, ',', ''), '^[+-]?[0-9]+$') AS BIGINT) AS number_of_buildings,
           try_cast(regexp_extract(replace(lotarea, ',', ''), '^[0-9]+$') AS BIGINT) AS lotarea,
           try_cast(regexp_extract(replace(bldgarea, ',', ''), '^[0-9]+$') AS BIGINT) AS bldgarea,
           try_cast(regexp_extract(replace(resarea, ',', ''), '^[0-9]+$') AS BIGINT) AS residential_area_sqft,
           try_cast(regexp_extract(replace(comarea, ',', ''), '^[0-9]+$') AS BIGINT) AS commercial_area_sqft,
           nullif(try_cast(regexp_extract(yearbuilt, '^[0-9]{4}$') AS BIGINT), 0) AS yearbuilt
    FROM texts
)
SELECT *,
       CASE WHEN bbl_text IS NULL THEN 'missing' WHEN bbl IS NULL THEN 'invalid' ELSE 'valid' END AS bbl_status,
       CASE WHEN landuse IS NULL THEN 'missing' WHEN land_use IS NULL THEN 'invalid' ELSE 'valid'
       END AS land_use_status,
       CASE WHEN building_class IS NULL THEN 'missing' ELSE 'present' END AS building_class_status,
       CASE WHEN lotarea_text IS NULL THEN 'missing' WHEN lotarea IS NULL THEN 'invalid' ELSE 'valid'
       END AS lotarea_status,
       CASE WHEN bldgarea_text IS NULL THEN 'missing' WHEN bldgarea IS NULL THEN 'invalid' ELSE 'valid'
       END AS bldgarea_status, CASE WHEN coalesce(trim(year_text, '0'), '') = '' THEN 'missing'
            WHEN yearbuilt IS NULL THEN 'invalid' ELSE 'valid'
       END AS yearbuilt_status
FROM numbers
