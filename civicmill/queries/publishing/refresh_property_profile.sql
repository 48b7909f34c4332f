-- uses: merged_requests AS usable_requests, property_profile
SELECT * FROM property_profile
