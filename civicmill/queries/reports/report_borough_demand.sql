-- uses: usable_requests
SELECT (row_number() OVER (ORDER BY count(*) DESC, borough))::INT AS place, borough, count(*) AS requests
FROM usable_requests GROUP BY borough
