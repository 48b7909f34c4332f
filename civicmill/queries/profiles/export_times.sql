-- The raw requests with their dates read strictly in the export's own format.
-- uses: parsed_times
WITH strict AS (SELECT * FROM parsed_times WHERE regexp_full_match(text, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d ..'))
SELECT r.*, created.parsed AS created_at, closed.parsed AS closed_at, due.parsed AS due_at, acted.parsed AS acted_at
FROM service_requests r
LEFT JOIN strict created ON created.text = created_date
LEFT JOIN strict closed ON closed.text = closed_date
LEFT JOIN strict due ON due.text = due_date
LEFT JOIN strict acted ON acted.text = resolution_action_updated_date
