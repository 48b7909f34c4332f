-- uses: lot_lookup, land_use_names
SELECT bbl, land_use, land_use_name, residential_units,
       CASE WHEN residential_units IS NULL THEN 'unknown' WHEN residential_units = 0 THEN '0 (non-res)'
            WHEN residential_units <= 2 THEN '1-2' WHEN residential_units <= 10 THEN '3-10'
            WHEN residential_units <= 50 THEN '11-50' ELSE '51+' END AS unit_band
FROM lot_lookup LEFT JOIN land_use_names USING (land_use)
