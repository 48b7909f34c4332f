-- uses: silver_requests
SELECT CASE WHEN lot_match_status = 'matched' THEN 'matched' WHEN bbl_status = 'valid' THEN 'unmatched_valid_bbl'
            ELSE bbl_status || '_bbl' END AS match_detail,
       lot_match_status, count(*) AS requests,
       (20000 * count(*) // (SELECT count(*) FROM silver_requests) + 1) // 2 / 100 AS share_pct
FROM silver_requests GROUP BY 1, 2
