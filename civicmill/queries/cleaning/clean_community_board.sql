-- uses: cleaned_requests
SELECT request_id, source.community_board AS community_board_raw, community_board, community_board_status
FROM cleaned_requests
