-- uses: usable_requests
SELECT (row_number() OVER (ORDER BY count(*) DESC, community_board, borough))::INT AS place,
       community_board, borough, count(*) AS requests
FROM usable_requests WHERE community_board IS NOT NULL GROUP BY community_board, borough QUALIFY place <= 10
