-- uses: export_times
WITH closed AS (
    SELECT unnest(['oldest', 'latest']) AS extreme, * FROM export_times WHERE closed_at IS NOT NULL
)
SELECT extreme,
       (row_number() OVER (PARTITION BY extreme ORDER BY epoch(closed_at) * if(extreme = 'oldest', 1, -1),
                           unique_key, problem, status, created_date, closed_date))::INT AS place,
       unique_key, problem, status, created_date, closed_date, closed_at
FROM closed QUALIFY place <= 10
