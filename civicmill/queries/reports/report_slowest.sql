-- uses: resolution_by_agency_complaint
SELECT (row_number() OVER (ORDER BY median_hours DESC, agency, complaint_type))::INT AS place,
       agency, complaint_type, closed_with_valid_time, median_hours, p90_hours, pct_unresolved
FROM resolution_by_agency_complaint WHERE enough_data QUALIFY place <= 10
