-- uses: matched_requests, property_repeat_problems
SELECT (SELECT count(DISTINCT bbl) FROM property_repeat_problems) AS repeat_properties,
       count(DISTINCT bbl) AS properties,
       (2000 * (SELECT count(DISTINCT bbl) FROM property_repeat_problems) // nullif(properties, 0) + 1) // 2 / 10
           AS repeat_pct
FROM matched_requests
