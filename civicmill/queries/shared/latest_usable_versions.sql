-- Each request's latest usable version.
-- uses: cleaned_versions
SELECT * FROM cleaned_versions WHERE quality_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY published_at DESC, update_id DESC) = 1
