-- uses: raw_cells
WITH limits (dataset, column_name, listed) AS (VALUES
    ('requests', 'borough', 15), ('requests', 'address_type', 15), ('requests', 'location_type', 20),
    ('requests', 'problem', 25), ('requests', 'agency', 150), ('requests', 'status', NULL),
    ('lots', 'landuse', 20), ('lots', 'bldgclass', 20)
), counts AS (
    SELECT dataset, column_name, listed, coalesce(text, '(missing)') AS category, count(*) AS records
    FROM raw_cells JOIN limits USING (dataset, column_name) GROUP BY ALL
)
SELECT dataset, column_name, (row_number() OVER (list ORDER BY records DESC, category))::INT AS place,
       category, records, (20000 * records // sum(records) OVER list + 1) // 2 / 100 AS share_pct
FROM counts WINDOW list AS (PARTITION BY dataset, column_name) QUALIFY listed IS NULL OR place <= listed
