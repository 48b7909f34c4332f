-- uses: usable_requests
SELECT agency, complaint_type, target_days, count(*) AS requests_due,
       count(hundredths) FILTER (closed_at <= created_at + to_days(target_days)) AS resolved_in_time,
       (20000 * resolved_in_time // requests_due + 1) // 2 / 100 AS in_time_pct
FROM (SELECT *, unnest([1, 7, 30]) AS target_days FROM usable_requests)
WHERE (hundredths IS NOT NULL OR status <> 'Closed') AND created_at + to_days(target_days) <= as_of
GROUP BY agency, complaint_type, target_days
