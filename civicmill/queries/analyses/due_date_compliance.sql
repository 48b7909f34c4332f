-- uses: usable_requests
SELECT agency, complaint_type, count(*) AS with_due_date,
       count(resolution_hours) FILTER (closed_at <= due_at) AS closed_on_time,
       count(resolution_hours) FILTER (closed_at > due_at) AS closed_late,
       count(*) FILTER (status <> 'Closed' AND due_at < as_of) AS open_overdue,
       (20000 * closed_on_time // nullif(count(resolution_hours), 0) + 1) // 2 / 100 AS on_time_pct
FROM usable_requests WHERE due_at >= created_at GROUP BY agency, complaint_type
