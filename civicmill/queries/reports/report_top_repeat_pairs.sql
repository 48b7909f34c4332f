-- uses: property_repeat_problems
SELECT (row_number() OVER (ORDER BY request_count DESC, bbl, complaint_type))::INT AS place, *
FROM property_repeat_problems QUALIFY place <= 10
