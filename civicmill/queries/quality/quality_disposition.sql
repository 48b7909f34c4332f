-- uses: screened_requests
WITH coded AS (
    SELECT request_id, coalesce(id_fault, creation_fault) IS NOT NULL AS is_rejected,
           list_sort(list_distinct([
               id_fault,
               creation_fault,
               CASE WHEN closed_at_before_1900 THEN 'closed_at_before_1900' END,
               CASE WHEN closed_at_parse_failed THEN 'invalid_closed_at' END,
               CASE WHEN closed_at_is_future THEN 'future_closed_at' END,
               CASE WHEN closed_before_created THEN 'closed_before_created' END,
               CASE WHEN status IS NULL THEN 'missing_status' END,
               CASE WHEN closed_status_missing_closed_date THEN 'closed_status_missing_closed_date' END,
               CASE WHEN non_closed_status_has_closed_date THEN 'non_closed_status_has_closed_date' END,
               CASE WHEN status NOT IN ('Closed', 'Open', 'In Progress', 'Pending', 'Assigned', 'Unspecified', 'Cancel',
                                        'Email Sent', 'Started', 'Completed') THEN 'unexpected_status' END,
               CASE WHEN bbl_status <> 'valid' THEN bbl_status || '_bbl' END,
               CASE WHEN borough_status = 'unexpected' THEN 'unexpected_borough' END
           ])) AS quality_reason_codes
    FROM screened_requests
)
SELECT request_id,
       CASE WHEN is_rejected THEN 'quarantined' WHEN len(quality_reason_codes) > 0 THEN 'flagged' ELSE 'accepted'
       END AS quality_status,
       quality_reason_codes
FROM coded
