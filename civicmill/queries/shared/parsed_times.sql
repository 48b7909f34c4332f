-- Every trimmed date text that occurs, with its time if it has one.
-- uses: snapshot
SELECT text,
       CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):\d\d:\d\d [AaPp][Mm]')
            THEN try_strptime(upper(text), '%m/%d/%Y %I:%M:%S %p')
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ Tt]\d\d:\d\d:\d\d')
            THEN try_strptime(replace(upper(text), 'T', ' '), '%Y-%m-%d %H:%M:%S')
       END AS parsed
FROM (
    SELECT DISTINCT trim(unnest([created_date, closed_date, due_date, resolution_action_updated_date]), ' ') AS text
    FROM snapshot
)
