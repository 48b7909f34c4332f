-- uses: usable_requests, refreshed_requests
WITH earlier AS (
    SELECT request_id, to_json(r) AS old FROM (SELECT * EXCLUDE (source) FROM usable_requests) r
), later AS (
    SELECT request_id, to_json(r) AS new FROM (SELECT * EXCLUDE (source) FROM refreshed_requests) r
)
SELECT request_id, CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change,
       [name FOR name IN ['agency', 'bbl', 'borough', 'closed_at', 'community_board', 'complaint_type', 'created_at',
                          'incident_zip', 'resolution_hours', 'status']
        IF change = 'changed' AND (old ->> name) IS DISTINCT FROM (new ->> name)] AS changed_columns
FROM earlier FULL JOIN later USING (request_id)
WHERE change <> 'changed' OR len(changed_columns) > 0
