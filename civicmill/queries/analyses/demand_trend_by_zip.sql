-- uses: usable_requests
WITH months AS (
    SELECT incident_zip, request_year, request_month, count(*) AS total_requests, request_year * 12 + request_month AS n
    FROM usable_requests WHERE incident_zip IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT this.* EXCLUDE (n),
           coalesce(sum(other.total_requests) FILTER (other.n = this.n - 12), 0)::BIGINT AS year_ago_requests,
           (sum(other.total_requests) FILTER (other.n BETWEEN this.n - 11 AND this.n))::BIGINT AS trailing_year_requests
    FROM months this JOIN months other ON this.incident_zip = other.incident_zip GROUP BY ALL
)
SELECT * EXCLUDE (trailing_year_requests),
       sign(total_requests - year_ago_requests)
           * ((20000 * abs(total_requests - year_ago_requests) // nullif(year_ago_requests, 0) + 1) // 2) / 100
           AS change_pct,
       trailing_year_requests
FROM compared
