-- The raw requests, with the time at which they are judged.
SELECT *, TIMESTAMP '2026-10-12 23:59:59' AS as_of FROM service_requests
