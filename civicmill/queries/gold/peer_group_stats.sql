-- uses: peer_members
SELECT peer_borough, peer_land_use, unit_band, count(*) AS peer_properties,
       quantile_disc(total_requests, 0.5) AS peer_median_requests,
       quantile_disc(total_requests, 0.9) AS peer_p90_requests,
       (200 * sum(total_requests) // count(*) + 1) // 2 / 100 AS peer_avg_requests
FROM peer_members GROUP BY ALL
