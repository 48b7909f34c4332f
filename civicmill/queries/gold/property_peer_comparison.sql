-- uses: peer_members, peer_group_stats
SELECT *,
       (20000 * (rank() OVER (PARTITION BY peer_borough, peer_land_use, unit_band ORDER BY total_requests) - 1)
           // greatest(peer_properties - 1, 1) + 1) // 2 / 100 AS peer_percentile,
       (200 * total_requests // peer_median_requests + 1) // 2 / 100 AS activity_ratio,
       peer_properties >= 10 AND total_requests > peer_p90_requests AND activity_ratio >= 3 AS is_unusually_high
FROM peer_members JOIN peer_group_stats USING (peer_borough, peer_land_use, unit_band)
