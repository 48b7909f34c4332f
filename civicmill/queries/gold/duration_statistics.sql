-- Duration statistics with exact quantiles, both per agency and type and per borough and month.
-- uses: usable_requests
WITH sums AS (
    SELECT agency, complaint_type, borough, request_year, request_month,
           count(*) AS total_requests, count(hundredths) AS closed_with_valid_time,
           count(*) FILTER (status <> 'Closed') AS num_unresolved,
           quantile_disc(hundredths, 0.5) / 100 AS median_hours, quantile_disc(hundredths, 0.9) / 100 AS p90_hours,
           (2 * sum(hundredths) // count(hundredths) + 1) // 2 AS mean,
           floor(stddev_samp(hundredths) + 0.5000001)::BIGINT AS deviation
    FROM usable_requests GROUP BY GROUPING SETS ((agency, complaint_type), (borough, request_year, request_month))
)
SELECT * EXCLUDE (mean, deviation), mean / 100 AS avg_hours, deviation / 100 AS stddev_hours,
       (20000 * num_unresolved // total_requests + 1) // 2 / 100 AS pct_unresolved,
       (200 * deviation // nullif(mean, 0) + 1) // 2 / 100 AS cv_hours,
       closed_with_valid_time >= 30 AS enough_data
FROM sums
