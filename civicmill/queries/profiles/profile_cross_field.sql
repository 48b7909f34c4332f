-- uses: cleaned_lots
WITH found (finding, group_value) AS (
    SELECT 'residential_exceeds_total', NULL FROM cleaned_lots WHERE residential_units > total_units
    UNION ALL
    SELECT 'zero_area_by_land_use', land_use FROM cleaned_lots WHERE bldgarea = 0
    UNION ALL
    SELECT 'zero_area_residential_by_class', building_class FROM cleaned_lots
    WHERE bldgarea = 0 AND land_use IN ('1', '2', '3')
)
SELECT *, count(*) AS records FROM found GROUP BY ALL
