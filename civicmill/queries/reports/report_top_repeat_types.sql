-- uses: property_repeat_problems
SELECT (row_number() OVER (ORDER BY count(*) DESC, complaint_type))::INT AS place,
       complaint_type, count(*) AS properties
FROM property_repeat_problems GROUP BY complaint_type QUALIFY place <= 10
