-- uses: duration_statistics
SELECT * EXCLUDE (agency, complaint_type) FROM duration_statistics WHERE request_year IS NOT NULL
