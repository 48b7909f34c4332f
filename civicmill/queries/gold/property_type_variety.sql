-- uses: matched_requests, property_profile
WITH per_property AS (
    SELECT land_use, building_class, count(*) AS properties, sum(total_requests)::BIGINT AS total_requests,
           (200 * sum(unique_complaint_types) // count(*) + 1) // 2 / 100 AS avg_types_per_property,
           (200 * sum(unique_agencies) // count(*) + 1) // 2 / 100 AS avg_agencies_per_property
    FROM property_profile GROUP BY ALL
), overall AS (
    SELECT lot_land_use, lot_building_class, count(DISTINCT complaint_type) AS distinct_complaint_types,
           count(DISTINCT agency) AS distinct_agencies
    FROM matched_requests GROUP BY ALL
)
SELECT per_property.*, distinct_complaint_types, distinct_agencies, properties >= 30 AS enough_properties
FROM per_property JOIN overall
  ON land_use IS NOT DISTINCT FROM lot_land_use AND building_class IS NOT DISTINCT FROM lot_building_class
