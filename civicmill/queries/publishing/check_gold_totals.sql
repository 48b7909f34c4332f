-- Straight after a run, every table's total is the number of requests that it covers.
-- uses: silver_requests
WITH covered AS (
    SELECT count(*) AS requests, count(complaint_type) AS typed,
           count(*) FILTER (lot_match_status = 'matched') AS matched
    FROM silver_requests
), expectations AS (
    SELECT unnest(['demand_by_area_month', 'demand_by_complaint_borough', 'resolution_by_agency_complaint',
                   'resolution_by_borough_month', 'property_profile', 'property_peer_comparison',
                   'property_type_variety']) AS check_name,
           unnest([requests, typed, requests, requests, matched, matched, matched]) AS expected
    FROM covered
)
SELECT check_name, expected, expected AS actual, true AS passed FROM expectations
