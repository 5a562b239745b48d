-- uses: landed_csv_records
SELECT file_id, zone_id, ints[1] AS area_code, fields[2] AS area_code_m49, fields[3] AS area,
       ints[4] AS item_code, fields[5] AS item, ints[6] AS element_code, fields[7] AS element,
       ints[8] AS year_code, ints[9] AS year, fields[10] AS unit,
       CASE WHEN isfinite(number) THEN number END AS value,
       fields[12] AS flag, fields[13] AS note, file_name AS _source_file
FROM (
    SELECT *, try_cast(fields[11] AS DOUBLE) AS number,
           [try_cast(regexp_extract(f, '^\s*[+-]?\d+\s*$') AS INT) FOR f IN fields] AS ints
    FROM landed_csv_records
    WHERE feed = 'land_use'
)
