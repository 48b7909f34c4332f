-- uses: lot_lookup, usable_requests, property_repeat_problems, cleaned_versions
WITH sightings AS (
    SELECT bbl, complaint_type, request_id, request_year, request_month FROM usable_requests
    UNION ALL
    SELECT bbl, complaint_type, request_id, request_year, request_month
    FROM cleaned_versions WHERE quality_reason IS NULL
)
SELECT bbl, complaint_type, count(DISTINCT request_id) AS request_count,
       count(DISTINCT (request_year, request_month)) AS active_months
FROM sightings SEMI JOIN lot_lookup USING (bbl) ANTI JOIN property_repeat_problems USING (bbl, complaint_type)
WHERE complaint_type IS NOT NULL GROUP BY ALL HAVING request_count >= 3 AND active_months >= 2
