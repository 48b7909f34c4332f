-- The usable requests after the monthly refresh.
-- uses: refreshed_snapshot AS snapshot, usable_requests
SELECT * FROM usable_requests
