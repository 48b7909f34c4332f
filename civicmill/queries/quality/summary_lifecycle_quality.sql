-- uses: cleaned_requests
SELECT count(*) AS total_requests,
       count(*) FILTER (created_at_missing) AS created_at_missing,
       count(*) FILTER (closed_at_missing) AS closed_at_missing,
       count(*) FILTER (created_at_parse_failed) AS created_at_parse_failed,
       count(*) FILTER (closed_at_parse_failed) AS closed_at_parse_failed,
       count(*) FILTER (created_at_before_1900) AS created_at_before_1900,
       count(*) FILTER (closed_at_before_1900) AS closed_at_before_1900,
       count(*) FILTER (created_at_is_future) AS created_at_is_future,
       count(*) FILTER (closed_at_is_future) AS closed_at_is_future,
       count(*) FILTER (closed_before_created) AS closed_before_created,
       count(*) FILTER (closed_status_missing_closed_date) AS closed_status_missing_closed_date,
       count(*) FILTER (non_closed_status_has_closed_date) AS non_closed_status_has_closed_date,
       count(resolution_hours) AS requests_with_resolution_hours,
       count(*) - count(resolution_hours) AS requests_without_resolution_hours
FROM cleaned_requests
