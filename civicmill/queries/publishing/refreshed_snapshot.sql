-- The raw snapshot with each request's latest version applied, judged at the end of the feed.
-- uses: feed_versions
WITH latest AS (
    SELECT * EXCLUDE (update_id, published_at) FROM feed_versions WHERE regexp_full_match(trim(unique_key, ' '), '\d+')
    QUALIFY row_number() OVER (PARTITION BY trim(unique_key, ' ') ORDER BY published_at DESC, update_id DESC) = 1
)
SELECT * FROM latest
UNION ALL
SELECT *, TIMESTAMP '2026-12-01 00:00:00'
FROM service_requests old ANTI JOIN latest ON trim(old.unique_key, ' ') = trim(latest.unique_key, ' ')
