-- uses: sales_series, yearly_index_means
WITH weather AS (
    SELECT zone_id, year AS year_start,
           max(mean) FILTER (series_id = 'rainfall_mm') AS rainfall_mm,
           max(mean) FILTER (series_id = 'rainfall_normal_mm') AS normal_mm
    FROM yearly_index_means GROUP BY ALL
)
SELECT market_id, zone_id, year_start, units_sold, rainfall_mm, normal_mm,
       rainfall_mm < normal_mm AS deficit_flag, units_sold >= previous AS sales_grew
FROM sales_series JOIN markets USING (market_id) JOIN weather USING (zone_id, year_start)
WHERE year_start >= 2010 AND rainfall_mm IS NOT NULL
