-- uses: usable_requests
SELECT borough, complaint_type, count(*) AS total_requests,
       (row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, complaint_type))::INT AS rank_in_borough,
       (20000 * count(*) // sum(count(*)) OVER (PARTITION BY borough) + 1) // 2 / 100 AS share_of_borough_pct
FROM usable_requests WHERE complaint_type IS NOT NULL GROUP BY borough, complaint_type
