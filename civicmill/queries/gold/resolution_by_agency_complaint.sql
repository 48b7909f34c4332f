-- uses: duration_statistics
SELECT * EXCLUDE (borough, request_year, request_month) FROM duration_statistics WHERE request_year IS NULL
