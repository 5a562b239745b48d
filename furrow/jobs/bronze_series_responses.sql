-- uses: response_records
SELECT file_id, zone_id, series_id, series_name,
       item ->> 'date' AS date_text, item ->> 'value' AS index_value
FROM response_records
WHERE feed = 'series' AND coalesce(
    try_cast(regexp_extract(date_text, '^\d{4}-\d\d-\d\d$') AS DATE) >= DATE '2000-01-01', true)
