-- uses: demand_by_complaint_borough
SELECT borough, rank_in_borough, complaint_type, total_requests, share_of_borough_pct
FROM demand_by_complaint_borough WHERE rank_in_borough <= 3
