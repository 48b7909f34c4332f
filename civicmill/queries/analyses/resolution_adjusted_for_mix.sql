-- uses: usable_requests
WITH excesses AS (
    SELECT community_board,
           ln(1 + resolution_hours)
               - avg(ln(1 + resolution_hours)) OVER (PARTITION BY agency, complaint_type, request_year) AS excess
    FROM usable_requests WHERE resolution_hours IS NOT NULL
), boards AS (
    SELECT community_board, count(*) AS n, avg(excess) AS m, stddev_samp(excess) AS s
    FROM excesses GROUP BY community_board
)
SELECT community_board, n AS resolved_requests, exp(m) AS delay_factor, exp(m - 1.96 * s / sqrt(n)) AS factor_low,
       exp(m + 1.96 * s / sqrt(n)) AS factor_high, exp(s) AS spread_factor, n >= 30 AS enough_data
FROM boards
