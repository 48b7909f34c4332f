-- uses: usable_requests, lot_lookup
WITH places AS (
    SELECT request_id, bbl_status, source.incident_address AS street, incident_zip AS zip
    FROM usable_requests WHERE bbl IS NULL
    UNION ALL BY NAME
    SELECT bbl, source.address AS street, trim(source.postcode, ' ') AS zip FROM lot_lookup
), addressed AS (
    SELECT *, nullif(upper(trim(regexp_replace(street, '[ \t\n\v\f\r]+', ' ', 'g'), ' ')), '') || ', ' || zip AS address
    FROM places WHERE regexp_full_match(zip, '[0-9]{5}')
), unambiguous AS (
    SELECT address, min(bbl) AS suggested_bbl FROM addressed GROUP BY address HAVING count(bbl) = 1
)
SELECT request_id, bbl_status, address, suggested_bbl
FROM addressed JOIN unambiguous USING (address) WHERE request_id IS NOT NULL
