-- uses: cleaned_lots
SELECT source.bbl AS bbl_raw, bbl, source.address, source.landuse, source.bldgclass, source.unitsres, source.lotarea,
       CASE WHEN bbl IS NULL THEN bbl_status ELSE 'duplicate_bbl' END AS quality_reason
FROM cleaned_lots QUALIFY bbl IS NULL OR count(*) OVER (PARTITION BY bbl) > 1
