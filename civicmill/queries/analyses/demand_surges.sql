-- uses: usable_requests
WITH days AS (
    SELECT borough, complaint_type, created_at::DATE AS request_date, count(*) AS requests
    FROM usable_requests GROUP BY ALL
), compared AS (
    SELECT today.*, sum(if(past.request_date >= today.request_date - 28, past.requests, 0)) AS earlier
    FROM days today JOIN days past
      ON past.borough IS NOT DISTINCT FROM today.borough
     AND past.complaint_type IS NOT DISTINCT FROM today.complaint_type AND past.request_date < today.request_date
    GROUP BY ALL HAVING min(past.request_date) <= today.request_date - 28
)
SELECT * EXCLUDE (earlier), (200 * earlier // 28 + 1) // 2 / 100 AS usual_requests
FROM compared WHERE requests >= 10 AND requests * 28 >= earlier * 3
