-- The true counts that approx_demand_rollup estimates.
-- uses: usable_requests
SELECT ['board', 'borough', NULL, 'city'][grouping(borough, community_board) + 1] AS area_level,
       borough, community_board, request_year, count(*) AS total_requests, count(DISTINCT bbl) AS properties
FROM usable_requests GROUP BY ROLLUP (borough, community_board), ROLLUP (request_year)
