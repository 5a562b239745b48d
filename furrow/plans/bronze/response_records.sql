-- The objects in the record arrays of all sound responses.
-- uses: response_arrays
SELECT *
FROM (
    SELECT file_id, feed, zone_id, series_id, series_name, unnest(elements) AS item
    FROM response_arrays
    WHERE http_status = 200 AND is_object
)
WHERE json_type(item) = 'OBJECT'
