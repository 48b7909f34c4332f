-- uses: matched_requests, property_repeat_problems, property_profile
WITH repeats AS (
    SELECT bbl, count(*) AS repeated_problem_types, sum(request_count)::BIGINT AS repeated_requests,
           max(span_days) AS longest_span_days,
           first(complaint_type ORDER BY request_count DESC, complaint_type) AS top_repeated_type,
           max(request_count) AS top_repeated_count
    FROM property_repeat_problems GROUP BY bbl
)
SELECT repeats.*, total_requests, borough, land_use, building_class, residential_units,
       (20000 * repeated_requests // total_requests + 1) // 2 / 100 AS repeat_share
FROM repeats JOIN property_profile USING (bbl)
