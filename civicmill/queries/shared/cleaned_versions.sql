-- Every version of the feed once, cleaned, with the reason if it is unusable.
-- uses: feed_versions AS snapshot, cleaned_requests
SELECT *, source.update_id, source.published_at,
       CASE WHEN request_id_status <> 'valid' THEN request_id_status || '_request_id' ELSE creation_fault
       END AS quality_reason
FROM cleaned_requests
