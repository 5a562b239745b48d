-- uses: landed_csv_records
SELECT file_id, zone_id, fields[1] AS stage, fields[2] AS players,
       wholes[3] AS index_value_100, wholes[4] AS margin_pct
FROM (
    SELECT *,
           [try_cast(regexp_extract(f, '^\s*[+-]?\d+(\.0*)?\s*$') AS BIGINT) FOR f IN fields]
               AS wholes
    FROM landed_csv_records
    WHERE feed = 'value_chain'
)
