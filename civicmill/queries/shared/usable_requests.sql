-- One cleaned row per usable request.
-- uses: screened_requests
SELECT * FROM screened_requests WHERE id_fault IS NULL AND creation_fault IS NULL
