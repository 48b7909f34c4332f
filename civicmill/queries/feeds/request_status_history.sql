-- uses: cleaned_versions
WITH changes AS (
    SELECT request_id, status, published_at, update_id,
           row_number() OVER timeline = 1 OR status IS DISTINCT FROM lag(status) OVER timeline AS changed
    FROM cleaned_versions WHERE request_id_status = 'valid'
    WINDOW timeline AS (PARTITION BY request_id ORDER BY published_at, update_id)
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY request_id ORDER BY published_at, update_id))::INT AS step_no
    FROM changes
)
SELECT request_id, step_no, status, min(published_at) AS valid_from,
       lead(min(published_at)) OVER (PARTITION BY request_id ORDER BY step_no) AS valid_to, count(*) AS versions
FROM numbered GROUP BY request_id, step_no, status
