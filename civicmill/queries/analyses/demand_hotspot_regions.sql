-- uses: usable_requests
WITH RECURSIVE points AS (
    SELECT try_cast(regexp_extract(trim(source.latitude, ' '), '^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE) AS north,
           try_cast(regexp_extract(trim(source.longitude, ' '), '^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE) AS east
    FROM usable_requests
), cells AS (
    SELECT floor(north * 256)::INT AS cell_row, floor(east * 256)::INT AS cell_col, count(*) AS requests
    FROM points WHERE north <> 0 AND east <> 0 AND abs(north) <= 90 AND abs(east) <= 180 GROUP BY ALL
), dense AS MATERIALIZED (
    SELECT * FROM cells QUALIFY requests * count(*) OVER () >= sum(requests) OVER ()
), touching AS MATERIALIZED (
    SELECT [a.cell_row, a.cell_col] AS cell, [b.cell_row, b.cell_col] AS neighbour
    FROM dense a JOIN dense b ON abs(a.cell_row - b.cell_row) <= 1 AND abs(a.cell_col - b.cell_col) <= 1
), reached (origin, cell) AS (
    SELECT cell, cell FROM touching GROUP BY cell HAVING min(neighbour) = cell
    UNION
    SELECT origin, neighbour FROM reached JOIN touching USING (cell)
), regions AS (
    SELECT cell, min(origin) AS region FROM reached GROUP BY cell
)
SELECT dense.*, region[1] AS region_row, region[2] AS region_col, count(*) OVER (PARTITION BY region) AS region_cells,
       (sum(requests) OVER (PARTITION BY region))::BIGINT AS region_requests
FROM dense JOIN regions ON cell = [cell_row, cell_col]
