-- uses: lot_lookup, matched_requests, label_lots
WITH history AS (
    SELECT bbl, count(*) AS total_requests, count(DISTINCT complaint_type) AS unique_complaint_types,
           count(DISTINCT agency) AS unique_agencies, count(DISTINCT (request_year, request_month)) AS active_months,
           min(created_at) AS first_request, max(created_at) AS last_request,
           (2 * sum(hundredths) // count(hundredths) + 1) // 2 / 100 AS avg_resolution_hours
    FROM matched_requests GROUP BY bbl
), commonest AS (
    SELECT bbl, borough FROM matched_requests WHERE borough IS NOT NULL GROUP BY bbl, borough
    QUALIFY row_number() OVER (PARTITION BY bbl ORDER BY count(*) DESC, borough) = 1
)
SELECT history.*, commonest.borough, lot.land_use, lot.building_class, lot.residential_units,
       lot.yearbuilt AS year_built, unit_band,
       CASE WHEN lot.residential_units > 0 THEN (200 * total_requests // lot.residential_units + 1) // 2 / 100
       END AS requests_per_res_unit,
       2026 - lot.yearbuilt AS building_age
FROM history LEFT JOIN commonest USING (bbl) JOIN lot_lookup lot USING (bbl) JOIN label_lots USING (bbl)
