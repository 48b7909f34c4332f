-- uses: lot_lookup, property_profile, property_repeat_summary, property_peer_comparison
WITH lots AS (
    SELECT *,
           if(coalesce(trim(source.unitsres, ' '), '') = '', 'missing',
              if(residential_units IS NULL, 'invalid', 'valid')) AS residential_units_status,
           if(coalesce(trim(source.unitstotal, ' '), '') = '', 'missing',
              if(total_units IS NULL, 'invalid', 'valid')) AS total_units_status,
           if(coalesce(trim(source.numbldgs, ' '), '') = '', 'missing',
              if(number_of_buildings IS NULL, 'invalid', 'valid')) AS number_of_buildings_status
    FROM lot_lookup
)
SELECT bbl, nullif(trim(source.address, ' '), '') AS property_address,
       nullif(trim(source.postcode, ' '), '') AS property_postcode,
       nullif(trim(source.tax_block, ' '), '') AS tax_block, nullif(trim(source.tax_lot, ' '), '') AS tax_lot,
       residential_units_status, total_units_status, number_of_buildings_status,
       [flag FOR flag IN [
           if(l.residential_units > 0 AND bldgarea = 0, 'homes_without_area', NULL),
           if(bldgarea_status = 'invalid', 'invalid_bldgarea', NULL),
           if(lotarea_status = 'invalid', 'invalid_lotarea', NULL),
           if(number_of_buildings_status = 'invalid', 'invalid_number_of_buildings', NULL),
           if(residential_units_status = 'invalid', 'invalid_residential_units', NULL),
           if(total_units_status = 'invalid', 'invalid_total_units', NULL),
           if(yearbuilt_status = 'invalid', 'invalid_yearbuilt', NULL),
           if(coalesce(bldgarea, 0) = 0, 'no_building_area', NULL),
           if(yearbuilt IS NULL, 'no_year_built', NULL),
           if(l.residential_units > total_units, 'residential_exceeds_total', NULL)
       ] IF flag IS NOT NULL] AS quality_flags,
       coalesce(p.total_requests, 0) AS total_requests, coalesce(repeated_problem_types, 0) AS repeated_problem_types,
       coalesce(is_unusually_high, false) AS is_unusually_high
FROM lots l
LEFT JOIN property_profile p USING (bbl)
LEFT JOIN property_repeat_summary USING (bbl)
LEFT JOIN property_peer_comparison USING (bbl)
