-- uses: bronze_series_responses
SELECT file_id, zone_id, series_id, series_name,
       try_cast(regexp_extract(date_text, '^\d{4}-\d\d-\d\d$') AS DATE) AS obs_date,
       year(obs_date)::INT AS year, month(obs_date)::INT AS month,
       try_cast(index_value AS DOUBLE) AS index_val
FROM bronze_series_responses
WHERE index_val > 0 AND isfinite(index_val)
