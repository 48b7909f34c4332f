-- uses: matched_requests
WITH problems AS (
    SELECT bbl, complaint_type, agency, created_at, closed_at, resolution_hours
    FROM matched_requests WHERE complaint_type IS NOT NULL
)
SELECT closure.agency, closure.complaint_type, count(*) AS closures,
       count(*) FILTER (later.created_at <= closure.closed_at + INTERVAL 720 HOUR) AS recurred,
       (20000 * recurred // closures + 1) // 2 / 100 AS recurrence_pct
FROM (SELECT * FROM problems WHERE resolution_hours IS NOT NULL) closure ASOF LEFT JOIN problems later
  ON closure.bbl = later.bbl AND closure.complaint_type = later.complaint_type AND closure.closed_at < later.created_at
GROUP BY 1, 2
