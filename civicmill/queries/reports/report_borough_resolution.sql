-- uses: resolution_by_borough_month
WITH means AS (
    SELECT borough,
           (2 * sum(round(median_hours * 100)::BIGINT) // (10 * count(*)) + 1) // 2 / 10 AS avg_monthly_median_hours,
           (2 * sum(round(cv_hours * 100)::BIGINT) // count(cv_hours) + 1) // 2 / 100 AS avg_monthly_cv
    FROM resolution_by_borough_month WHERE enough_data GROUP BY borough
)
SELECT (row_number() OVER (ORDER BY avg_monthly_median_hours DESC, borough))::INT AS place, * FROM means
