-- uses: screened_requests, quarantine_request_ids, quarantine_request_dates, quarantine_lots
SELECT 'quarantine_request_ids' AS quarantine, quality_reason, count(*) AS records
FROM quarantine_request_ids GROUP BY ALL
UNION ALL SELECT 'quarantine_request_dates', quality_reason, count(*) FROM quarantine_request_dates GROUP BY ALL
UNION ALL SELECT 'quarantine_lots', quality_reason, count(*) FROM quarantine_lots GROUP BY ALL
