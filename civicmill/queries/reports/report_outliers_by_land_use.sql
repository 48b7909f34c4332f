-- uses: property_peer_comparison, land_use_names
SELECT (row_number() OVER (ORDER BY count(*) DESC, land_use_name))::INT AS place, land_use_name,
       count(*) AS flagged_properties
FROM property_peer_comparison LEFT JOIN land_use_names ON land_use = peer_land_use
WHERE is_unusually_high GROUP BY land_use_name
