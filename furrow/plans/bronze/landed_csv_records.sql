-- The fields of every data record in the landed CSV files, empty ones as null.
WITH lines AS (
    SELECT file_id, feed, zone_id, file_name,
           unnest(regexp_extract_all(ltrim(body, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')[2:]) AS line
    FROM landed_files
    WHERE feed IN ('land_use', 'value_chain')
)
SELECT file_id, feed, zone_id, file_name,
       [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
FROM lines
