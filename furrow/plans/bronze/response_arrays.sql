-- Every JSON response, whether its body is one object, and the elements of its record array.
SELECT file_id, feed, zone_id, series_id, series_name, http_status,
       coalesce(json_type(document) = 'OBJECT', false) AS is_object,
       CASE feed WHEN 'trade' THEN json_extract(document, '$.data[*]')
                 ELSE json_extract(document, '$.observations[*]') END AS elements
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM landed_files)
WHERE feed IN ('trade', 'series')
