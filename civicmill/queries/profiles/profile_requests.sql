-- uses: export_times
WITH texts AS (
    SELECT created_at, closed_at,
           nullif(trim(COLUMNS(['unique_key', 'created_date', 'closed_date', 'problem', 'bbl',
                                'status', 'agency', 'borough']), ' '), ''),
           regexp_full_match(trim(COLUMNS(['latitude', 'longitude']), ' '), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') IS TRUE
    FROM export_times
)
SELECT count(*) AS record_count,
       count(DISTINCT problem) AS distinct_nonblank_complaint_types,
       count(DISTINCT bbl) AS distinct_nonmissing_bbls,
       count(*) - count(unique_key) AS missing_unique_keys,
       count(*) FILTER (NOT regexp_full_match(unique_key, '\d+')) AS invalid_unique_key_formats,
       count(*) - count(created_date) AS missing_created_dates,
       count(created_date) - count(created_at) AS invalid_created_dates,
       count(*) - count(closed_date) AS missing_closed_dates,
       count(closed_date) - count(closed_at) AS invalid_closed_dates,
       count(*) - count(bbl) AS missing_bbls,
       count(*) FILTER (NOT regexp_full_match(bbl, '[1-5]\d{9}')) AS invalid_nonmissing_bbls,
       count(*) FILTER (regexp_full_match(bbl, '[1-5]\d{9}')) AS valid_format_bbls,
       count(*) - count(status) AS missing_status,
       count(*) - count(problem) AS missing_complaint_type,
       count(*) - count(agency) AS missing_agency,
       count(*) - count(borough) AS missing_borough,
       count(*) FILTER (NOT latitude) AS missing_latitude,
       count(*) FILTER (NOT longitude) AS missing_longitude,
       count(*) FILTER (NOT (latitude AND longitude)) AS records_missing_either_coordinate,
       min(created_at) AS earliest_valid_created_at, max(created_at) AS latest_valid_created_at,
       min(closed_at) AS earliest_valid_closed_at, max(closed_at) AS latest_valid_closed_at,
       count(*) FILTER (closed_at < created_at) AS closed_before_created
FROM texts
