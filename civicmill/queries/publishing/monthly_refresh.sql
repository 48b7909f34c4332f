-- uses: refreshed_snapshot AS snapshot, demand_by_area_month
SELECT * FROM demand_by_area_month
