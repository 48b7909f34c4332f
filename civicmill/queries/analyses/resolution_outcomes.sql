-- uses: usable_requests
WITH closed AS (
    SELECT agency, hundredths,
           nullif(trim(regexp_replace(source.resolution_description, '[ \t\n\v\f\r]+', ' ', 'g'), ' '), '') AS text
    FROM usable_requests WHERE status = 'Closed'
), standard AS (
    SELECT text AS wording FROM closed WHERE text IS NOT NULL GROUP BY text HAVING count(*) >= 30
), classified AS (
    SELECT *, coalesce((SELECT arg_max(wording, length(wording)) FROM standard
                        WHERE starts_with(text || ' ', wording || ' ')),
                       if(text IS NULL, '(missing)', '(other)')) AS outcome,
           count(*) OVER (PARTITION BY agency) AS of_agency
    FROM closed
)
SELECT agency, outcome, count(*) AS requests, (20000 * count(*) // of_agency + 1) // 2 / 100 AS share_pct,
       (2 * sum(hundredths) // count(hundredths) + 1) // 2 / 100 AS avg_hours
FROM classified GROUP BY agency, outcome, of_agency
