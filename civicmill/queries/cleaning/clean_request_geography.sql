-- uses: cleaned_requests
SELECT request_id, source.borough AS borough_raw, borough, borough_status,
       source.incident_zip AS incident_zip_raw, incident_zip, incident_zip_status
FROM cleaned_requests
