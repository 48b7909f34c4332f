-- The usable requests, replaced or extended by the latest usable versions.
-- uses: usable_requests, latest_usable_versions
SELECT * EXCLUDE (source) FROM latest_usable_versions
UNION ALL BY NAME
SELECT * EXCLUDE (source) FROM usable_requests ANTI JOIN latest_usable_versions USING (request_id)
