-- uses: quality_disposition
SELECT count(*) AS input_rows,
       count(*) FILTER (quality_status IN ('accepted', 'flagged')) AS usable_rows,
       count(*) FILTER (quality_status = 'accepted') AS accepted_rows,
       count(*) FILTER (quality_status = 'flagged') AS flagged_rows,
       count(*) FILTER (quality_status = 'quarantined') AS quarantined_rows,
       count(*) FILTER (list_contains(quality_reason_codes, 'duplicate_request_id')) AS duplicate_rows
FROM quality_disposition
