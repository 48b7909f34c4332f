SELECT nullif(trim(status, ' '), '') AS status, count(*) AS total_records,
       count(*) FILTER (trim(created_date, ' ') <> '') AS records_with_created_date,
       count(*) FILTER (trim(due_date, ' ') <> '') AS records_with_due_date,
       count(*) FILTER (trim(closed_date, ' ') <> '') AS records_with_closed_date
FROM service_requests GROUP BY 1
