-- The Silver requests that found their lot.
-- uses: silver_requests
SELECT * FROM silver_requests WHERE lot_match_status = 'matched'
