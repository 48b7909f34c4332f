-- uses: cleaned_requests
SELECT bbl, count(*) AS approx_requests FROM cleaned_requests WHERE bbl IS NOT NULL
GROUP BY bbl HAVING count(*) * 1000 >= (SELECT count(bbl) FROM cleaned_requests)
