-- uses: property_repeat_summary, land_use_names
SELECT (row_number() OVER (ORDER BY repeated_requests DESC, bbl))::INT AS place, bbl, borough, land_use_name,
       residential_units, repeated_problem_types, repeated_requests, top_repeated_type, repeat_share
FROM property_repeat_summary LEFT JOIN land_use_names USING (land_use) QUALIFY place <= 10
