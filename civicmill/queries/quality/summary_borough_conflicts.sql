-- uses: usable_requests
WITH implied AS (
    SELECT 'community_board' AS evidence, borough, borough_status, community_board[4:] AS implied_borough
    FROM usable_requests
    UNION ALL
    SELECT 'bbl', borough, borough_status, ['MANHATTAN', 'BRONX', 'BROOKLYN', 'QUEENS', 'STATEN ISLAND'][bbl[1]::INT]
    FROM usable_requests
)
SELECT evidence, borough, implied_borough, count(*) AS requests
FROM implied WHERE borough_status = 'valid' AND borough <> implied_borough GROUP BY ALL
