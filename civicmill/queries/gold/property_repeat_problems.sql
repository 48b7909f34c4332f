-- uses: matched_requests
SELECT bbl, complaint_type, count(*) AS request_count, count(DISTINCT (request_year, request_month)) AS active_months,
       min(created_at) AS first_request, max(created_at) AS last_request,
       (max(created_at)::DATE - min(created_at)::DATE)::INT AS span_days
FROM matched_requests WHERE complaint_type IS NOT NULL
GROUP BY ALL HAVING request_count >= 3 AND active_months >= 2
