-- uses: lot_lookup, usable_requests
WITH counted AS (
    SELECT *, (SELECT count(*) FROM usable_requests r WHERE r.bbl = lot.bbl) AS requests FROM lot_lookup lot
)
SELECT land_use, yearbuilt // 10 * 10 AS decade_built, count(*) AS lots,
       count(*) FILTER (requests > 0) AS lots_with_requests,
       sum(requests)::BIGINT AS total_requests,
       sum(requests) FILTER (residential_units > 0) / sum(residential_units) FILTER (residential_units > 0)
           AS requests_per_res_unit,
       1000 * sum(requests) FILTER (bldgarea > 0) / sum(bldgarea) FILTER (bldgarea > 0) AS requests_per_1000_sqft
FROM counted GROUP BY ALL
