-- Linking each report to the one before it at the same place connects the same reports as linking all pairs.
-- uses: usable_requests
WITH RECURSIVE reports AS MATERIALIZED (
    SELECT request_id, created_at, complaint_type, row_number() OVER (ORDER BY created_at, request_id) AS report,
           [bbl, incident_zip || '/' || nullif(upper(trim(source.street_name, ' ')), '')] AS places
    FROM usable_requests
), steps AS (
    SELECT report, lag(report) OVER timeline AS previous
    FROM (SELECT *, unnest(places) AS place FROM reports) WHERE place IS NOT NULL AND complaint_type IS NOT NULL
    WINDOW timeline AS (PARTITION BY complaint_type, place ORDER BY report)
    QUALIFY lag(created_at) OVER timeline >= created_at - INTERVAL 24 HOUR
), links (report, other) AS MATERIALIZED (
    SELECT report, previous FROM steps UNION SELECT previous, report FROM steps
), reached (origin, report) AS (
    SELECT report, report FROM reports ANTI JOIN steps USING (report)
    UNION
    SELECT origin, other FROM reached JOIN links USING (report)
), incidents AS (
    SELECT report, min(origin) AS origin FROM reached GROUP BY report
)
SELECT member.request_id, earliest.request_id AS incident_id, count(*) OVER (PARTITION BY origin) AS incident_reports
FROM incidents JOIN reports member USING (report) JOIN reports earliest ON earliest.report = origin
