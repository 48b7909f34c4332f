-- uses: property_profile
SELECT (row_number() OVER (ORDER BY total_requests DESC, bbl))::INT AS place, *
FROM property_profile QUALIFY place <= 10
