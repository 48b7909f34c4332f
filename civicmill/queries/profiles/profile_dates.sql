-- uses: export_times
WITH dates (column_name, text, parsed, created_at) AS (
    SELECT 'created_date', created_date, created_at, created_at FROM export_times
    UNION ALL SELECT 'closed_date', closed_date, closed_at, created_at FROM export_times
    UNION ALL SELECT 'due_date', due_date, due_at, created_at FROM export_times
    UNION ALL SELECT 'resolution_action_updated_date', resolution_action_updated_date, acted_at, created_at
    FROM export_times
)
SELECT column_name, count(*) FILTER (coalesce(trim(text, ' '), '') = '') AS missing_values,
       count(*) FILTER (trim(text, ' ') <> '' AND parsed IS NULL) AS invalid_values,
       min(parsed) AS earliest_at, max(parsed) AS latest_at, count(*) FILTER (parsed < created_at) AS before_created
FROM dates GROUP BY ALL
