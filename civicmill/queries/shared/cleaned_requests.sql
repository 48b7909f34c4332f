-- Every raw request as `source`, with its cleaned values, statuses and flags.
-- uses: snapshot, parsed_times
WITH texts AS (
    SELECT s AS source, as_of,
           trim(unique_key, ' ') AS request_id,
           nullif(trim(bbl, ' '), '') AS bbl_text,
           nullif(trim(incident_zip, ' '), '') AS zip_text,
           nullif(upper(trim(community_board, ' ')), '') AS board_text,
           nullif(lower(trim(problem, ' ')), '') AS type_text,
           nullif(nullif(lower(trim(problem_detail, ' ')), ''), 'n/a') AS detail_text,
           nullif(trim(regexp_replace(status, '[ \t\n\v\f\r]+', ' ', 'g'), ' '), '') AS status_text,
           nullif(upper(trim(borough, ' ')), '') AS borough,
           nullif(upper(trim(agency, ' ')), '') AS agency,
           nullif(trim(status, ' '), '') AS status_raw,
           nullif(trim(created_date, ' '), '') AS created_at_raw,
           nullif(trim(closed_date, ' '), '') AS closed_at_raw,
           created.parsed AS created, closed.parsed AS closed,
           due.parsed AS due_at, acted.parsed AS resolution_action_updated_at
    FROM snapshot s
    LEFT JOIN parsed_times created ON created.text = trim(created_date, ' ')
    LEFT JOIN parsed_times closed ON closed.text = trim(closed_date, ' ')
    LEFT JOIN parsed_times due ON due.text = trim(due_date, ' ')
    LEFT JOIN parsed_times acted ON acted.text = trim(resolution_action_updated_date, ' ')
), cleaned AS (
    SELECT *,
           CASE WHEN regexp_full_match(bbl_text, '[1-5][0-9]{9}') THEN bbl_text END AS bbl,
           CASE WHEN regexp_full_match(zip_text, '[0-9]{5}') THEN zip_text END AS incident_zip,
           CASE WHEN regexp_full_match(board_text, '[0-9]{2} (BRONX|BROOKLYN|MANHATTAN|QUEENS|STATEN ISLAND)')
                THEN board_text END AS community_board,
           array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(type_text, ' ')], ' ')
               AS complaint_type,
           array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(detail_text, ' ')], ' ')
               AS complaint_detail,
           coalesce([known FOR known IN ['Closed', 'Open', 'In Progress', 'Pending', 'Assigned', 'Unspecified',
                                         'Cancel',
                                         'Email Sent', 'Started', 'Completed'] IF lower(known) = lower(status_text)][1],
                    status_text) AS status,
           CASE WHEN year(created) >= 1900 THEN created END AS created_at,
           CASE WHEN year(closed) >= 1900 THEN closed END AS closed_at,
           created_at_raw IS NULL AS created_at_missing,
           created_at_raw IS NOT NULL AND created IS NULL AS created_at_parse_failed,
           (year(created) < 1900) IS TRUE AS created_at_before_1900,
           (created > as_of) IS TRUE AS created_at_is_future,
           closed_at_raw IS NULL AS closed_at_missing,
           closed_at_raw IS NOT NULL AND closed IS NULL AS closed_at_parse_failed,
           (year(closed) < 1900) IS TRUE AS closed_at_before_1900,
           (closed > as_of) IS TRUE AS closed_at_is_future,
           (closed < created AND year(closed) >= 1900) IS TRUE AS closed_before_created
    FROM texts
), judged AS (
    SELECT *,
           CASE WHEN coalesce(request_id, '') = '' THEN 'missing'
                WHEN regexp_full_match(request_id, '[0-9]+') THEN 'valid' ELSE 'invalid' END AS request_id_status,
           CASE WHEN bbl_text IS NULL THEN 'missing' WHEN bbl IS NULL THEN 'invalid' ELSE 'valid' END AS bbl_status,
           CASE WHEN zip_text IS NULL THEN 'missing' WHEN incident_zip IS NULL THEN 'invalid_format' ELSE 'valid'
           END AS incident_zip_status,
           CASE WHEN borough IS NULL THEN 'missing'
                WHEN borough = 'UNSPECIFIED' THEN 'unspecified'
                WHEN borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND') THEN 'valid'
                ELSE 'unexpected' END AS borough_status,
           CASE WHEN board_text IS NULL THEN 'missing'
                WHEN contains(board_text, 'UNSPECIFIED') THEN 'unspecified'
                WHEN regexp_full_match(board_text,
                                       '64 MANHATTAN|5[56] BROOKLYN|2[6-8] BRONX|8[0-4] QUEENS|95 STATEN ISLAND')
                THEN 'special_area'
                WHEN community_board[1:2]::INT BETWEEN 1 AND
                     MAP {'BRONX': 12, 'BROOKLYN': 18, 'MANHATTAN': 12, 'QUEENS': 14,
                          'STATEN ISLAND': 3}[community_board[4:]]
                THEN 'valid'
                WHEN community_board IS NOT NULL THEN 'invalid_number'
                ELSE 'unexpected' END AS community_board_status,
           (status = 'Closed' AND closed_at_missing) IS TRUE AS closed_status_missing_closed_date,
           (status <> 'Closed' AND closed_at IS NOT NULL AND NOT created_at_before_1900) IS TRUE
               AS non_closed_status_has_closed_date,
           CASE WHEN created_at_missing THEN 'missing_created_at'
                WHEN created_at_parse_failed THEN 'invalid_created_at'
                WHEN created_at_before_1900 THEN 'created_at_before_1900'
                WHEN created_at_is_future THEN 'future_created_at' END AS creation_fault,
           CASE WHEN status = 'Closed' AND closed_at > created_at AND closed_at <= as_of
                THEN (date_diff('second', created_at, closed_at) * 200 + 3600) // 7200 END AS hundredths
    FROM cleaned
)
SELECT *,
       hundredths / 100 AS resolution_hours,
       year(created_at)::INT AS request_year,
       month(created_at)::INT AS request_month,
       bbl_status = 'valid' AS bbl_join_eligible,
       request_id_status = 'invalid' OR bbl_status = 'invalid' OR borough_status = 'unexpected'
           OR community_board_status IN ('invalid_number', 'unexpected') OR incident_zip_status = 'invalid_format'
           AS has_invalid_field,
       CASE WHEN status IS NULL THEN 'missing_status'
            WHEN closed_at_before_1900 THEN 'closed_at_before_1900'
            WHEN closed_at_parse_failed THEN 'invalid_closed_date'
            WHEN closed_at_is_future THEN 'future_closed_at'
            WHEN closed_status_missing_closed_date THEN 'closed_status_missing_closed_date'
            WHEN non_closed_status_has_closed_date THEN 'non_closed_status_has_closed_date'
            ELSE 'consistent' END AS status_date_consistency,
       CASE WHEN creation_fault IS NOT NULL THEN creation_fault
            WHEN closed_at_before_1900 THEN 'closed_at_before_1900'
            WHEN closed_at_parse_failed THEN 'invalid_closed_at'
            WHEN closed_at_is_future THEN 'future_closed_at'
            WHEN closed_before_created THEN 'closed_before_created'
            WHEN status IS NULL THEN 'missing_status'
            WHEN closed_status_missing_closed_date THEN 'closed_status_missing_closed_date'
            WHEN non_closed_status_has_closed_date THEN 'non_closed_status_has_closed_date'
            ELSE 'ok' END AS lifecycle_quality_status
FROM judged
