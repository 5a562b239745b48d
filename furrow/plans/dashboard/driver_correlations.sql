-- uses: sales_series, yearly_index_means
WITH wanted AS (
    SELECT market_id, zone_id, year_start, units_sold,
           unnest(['rainfall_mm', 'support_price', 'farm_income', 'vehicle_density', 'equip_ppi'])
               AS driver,
           unnest([0, 0, 0, 1, 0]) AS lag_years
    FROM sales_series JOIN markets USING (market_id)
), measured AS (
    SELECT market_id, driver, lag_years, count(mean) AS n, corr(units_sold, mean) AS r
    FROM wanted w
    LEFT JOIN yearly_index_means m
      ON m.zone_id = w.zone_id AND series_id = driver AND year = year_start - lag_years
     AND year BETWEEN 2010 AND 2024 AND year_start BETWEEN 2010 AND 2024
    GROUP BY ALL
)
SELECT *,
       (row_number() OVER (PARTITION BY market_id ORDER BY abs(pearson_r) NULLS FIRST, driver))::INT
           AS magnitude_order
FROM (
    SELECT market_id, driver, lag_years, n,
           CASE WHEN n < 3 THEN 0
                WHEN isfinite(r) THEN round(r::TEXT::DECIMAL(38, 18), 3)::DOUBLE END AS raw_r,
           if(driver = 'equip_ppi', 0 - raw_r, raw_r) AS pearson_r
    FROM measured
)
