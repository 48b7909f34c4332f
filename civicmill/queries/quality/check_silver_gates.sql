-- uses: screened_requests, cleaned_lots, usable_requests, lot_lookup, silver_requests
-- uses: quarantine_request_ids, quarantine_request_dates, quarantine_lots
SELECT *, expected = actual AS passed FROM (VALUES
    ('requests_conserved', (SELECT count(*) FROM service_requests),
     (SELECT count(*) FROM silver_requests) + (SELECT count(*) FROM quarantine_request_ids)
         + (SELECT count(*) FROM quarantine_request_dates)),
    ('lots_conserved', (SELECT count(*) FROM tax_lots),
     (SELECT count(*) FROM lot_lookup) + (SELECT count(*) FROM quarantine_lots)),
    ('lot_keys_unique', (SELECT count(*) FROM lot_lookup), (SELECT count(DISTINCT bbl) FROM lot_lookup)),
    ('enrichment_keeps_rows', (SELECT count(*) FROM usable_requests), (SELECT count(*) FROM silver_requests)),
    ('request_ids_unique', (SELECT count(*) FROM silver_requests),
     (SELECT count(DISTINCT request_id) FROM silver_requests)),
    ('raw_ids_unique', (SELECT count(*) FROM screened_requests WHERE request_id_status = 'valid'),
     (SELECT count(DISTINCT request_id) FROM screened_requests WHERE request_id_status = 'valid')),
    ('raw_lots_keep_rows', (SELECT count(*) FROM silver_requests),
     (SELECT count(*) FROM silver_requests LEFT JOIN cleaned_lots USING (bbl)))
) AS checks (check_name, expected, actual)
