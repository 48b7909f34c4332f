-- uses: property_peer_comparison, land_use_names
SELECT (row_number() OVER (ORDER BY activity_ratio DESC, bbl))::INT AS place, bbl, peer_borough, land_use_name,
       unit_band, total_requests, peer_median_requests, activity_ratio, peer_percentile
FROM property_peer_comparison LEFT JOIN land_use_names ON land_use = peer_land_use
WHERE is_unusually_high QUALIFY place <= 10
