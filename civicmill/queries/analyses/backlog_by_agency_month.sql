-- uses: usable_requests
WITH tracked AS (
    SELECT agency, date_trunc('month', created_at) AS opened_in,
           CASE WHEN resolution_hours IS NOT NULL THEN date_trunc('month', closed_at) END AS resolved_in
    FROM usable_requests WHERE resolution_hours IS NOT NULL OR status <> 'Closed'
), calendar AS (
    SELECT agency,
           unnest(generate_series(min(opened_in), TIMESTAMP '2026-10-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM tracked GROUP BY agency
)
SELECT calendar.agency, month_start, count(*) FILTER (opened_in = month_start) AS opened,
       count(*) FILTER (resolved_in = month_start) AS resolved,
       count(*) FILTER (opened_in <= month_start AND (resolved_in IS NULL OR resolved_in > month_start)) AS backlog
FROM calendar JOIN tracked ON calendar.agency IS NOT DISTINCT FROM tracked.agency GROUP BY ALL
