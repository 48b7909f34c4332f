-- uses: property_peer_comparison
SELECT count(*) FILTER (is_unusually_high) AS flagged_properties, count(*) AS properties,
       (20000 * flagged_properties // nullif(properties, 0) + 1) // 2 / 100 AS flagged_pct
FROM property_peer_comparison
