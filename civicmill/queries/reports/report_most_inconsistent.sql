-- uses: resolution_by_agency_complaint
SELECT (row_number() OVER (ORDER BY cv_hours DESC, agency, complaint_type))::INT AS place,
       agency, complaint_type, closed_with_valid_time, avg_hours, stddev_hours, cv_hours
FROM resolution_by_agency_complaint WHERE enough_data QUALIFY place <= 10
