-- uses: cleaned_requests
SELECT status,
       CASE WHEN closed_at_missing THEN 'missing'
            WHEN closed_at_parse_failed THEN 'unreadable'
            WHEN closed_at_before_1900 THEN 'placeholder'
            WHEN closed_at_is_future THEN 'future'
            WHEN closed_at::DATE < created_at::DATE THEN 'reversed_earlier_day'
            WHEN closed_at < created_at THEN 'reversed_same_day'
            WHEN closed_at = created_at THEN 'at_creation'
            WHEN closed_at > created_at THEN 'after_creation'
            ELSE 'creation_unknown' END AS closing_state,
       count(*) AS records
FROM cleaned_requests GROUP BY ALL
