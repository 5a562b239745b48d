-- uses: response_arrays
SELECT file_id, feed,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN NOT is_object THEN 'corrupt'
            WHEN coalesce(len(elements), 0) = 0 THEN 'empty'
            ELSE 'loaded' END AS status,
       CASE WHEN status = 'loaded' THEN len(elements) ELSE 0 END AS record_count
FROM response_arrays
