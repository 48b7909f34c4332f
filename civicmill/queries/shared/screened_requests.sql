-- Every cleaned request, with `id_fault` set for bad IDs and for all but the copy with the lowest fingerprint.
-- uses: cleaned_requests
WITH documents AS (
    SELECT *, map_entries(to_json(source)::MAP(VARCHAR, VARCHAR)) AS fields FROM cleaned_requests
), fingerprinted AS (
    SELECT * EXCLUDE (fields),
           sha256('{' || array_to_string(['"' || field.key || '":' || to_json(field.value)
                                          FOR field IN list_sort(fields)
                                          IF field.value IS NOT NULL AND field.key <> 'as_of'], ',') || '}')
               AS fingerprint
    FROM documents
)
SELECT *,
       CASE WHEN request_id_status <> 'valid' THEN request_id_status || '_request_id'
            WHEN row_number() OVER (PARTITION BY request_id ORDER BY fingerprint) > 1 THEN 'duplicate_request_id'
       END AS id_fault
FROM fingerprinted
